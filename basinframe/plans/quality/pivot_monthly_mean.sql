-- Each basin's monthly mean of means for the ten parameters sampled most overall.
-- uses: typed_samples, top_categories
WITH times AS (
    SELECT cuenca, ranking AS k, sampled, date_trunc('month', sampled)::DATE AS fecha,
           avg(cleaned_value) AS y
    FROM typed_samples JOIN top_categories USING (propiedad_observada)
    WHERE cuenca IS NOT NULL AND sampled IS NOT NULL AND cleaned_value IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT cuenca, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM times
    GROUP BY cuenca
)
SELECT cuenca, last_day(fecha) AS fecha,
       avg(y) FILTER (k = 1) AS lab_01, avg(y) FILTER (k = 2) AS lab_02,
       avg(y) FILTER (k = 3) AS lab_03, avg(y) FILTER (k = 4) AS lab_04,
       avg(y) FILTER (k = 5) AS lab_05, avg(y) FILTER (k = 6) AS lab_06,
       avg(y) FILTER (k = 7) AS lab_07, avg(y) FILTER (k = 8) AS lab_08,
       avg(y) FILTER (k = 9) AS lab_09, avg(y) FILTER (k = 10) AS lab_10,
       (SELECT list(propiedad_observada ORDER BY ranking) FROM top_categories) AS parameters
FROM calendar LEFT JOIN times USING (cuenca, fecha)
GROUP BY cuenca, fecha
