-- The median slope and tau over all pairs of the same calendar month.
-- uses: typed_samples
WITH times AS (
    SELECT cuenca, propiedad_observada, sampled, favg(cleaned_value) AS y
    FROM typed_samples
    WHERE cuenca IS NOT NULL AND propiedad_observada IS NOT NULL
        AND sampled IS NOT NULL AND cleaned_value IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT cuenca, propiedad_observada, year(sampled) AS x, month(sampled) AS season, favg(y) AS y
    FROM times
    GROUP BY ALL
), slopes AS (
    SELECT cuenca, propiedad_observada,
           CASE WHEN abs(b.y - a.y) <= 1e-9 * greatest(abs(a.y), abs(b.y)) THEN 0
                ELSE (b.y - a.y) / (b.x - a.x) END AS slope
    FROM months a JOIN months b USING (cuenca, propiedad_observada, season)
    WHERE a.x < b.x
)
SELECT cuenca, propiedad_observada, month_count, count(slope) AS pair_count,
       median(slope) AS slope_per_year, avg(sign(slope)) AS tau
FROM (SELECT cuenca, propiedad_observada, count(*) AS month_count FROM months GROUP BY ALL)
LEFT JOIN slopes USING (cuenca, propiedad_observada)
GROUP BY ALL
