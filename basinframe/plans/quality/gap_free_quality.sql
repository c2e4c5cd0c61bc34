-- Interpolated monthly series of the top parameters of every basin, and of the study river as
-- basin null.
-- uses: typed_samples
WITH results AS (
    SELECT [cuenca] AS area, propiedad_observada AS name, sampled, cleaned_value AS y
    FROM typed_samples
    WHERE cuenca IS NOT NULL
    UNION ALL
    SELECT [], propiedad_observada, sampled, plain_value FROM typed_samples WHERE on_study_river
), top AS (
    SELECT area, name
    FROM results
    WHERE name IS NOT NULL
    GROUP BY area, name
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY count(*) DESC, name) <= 10
), times AS (
    SELECT area, name, sampled, favg(y) AS y
    FROM results JOIN top USING (area, name)
    WHERE sampled IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT area, name, date_trunc('month', sampled)::DATE AS fecha, favg(y) AS y
    FROM times
    GROUP BY ALL
), calendar AS (
    SELECT area, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM months
    GROUP BY area
), cells AS (
    SELECT * FROM calendar JOIN (SELECT DISTINCT area, name FROM months) USING (area)
)
SELECT c.area[1] AS cuenca, last_day(c.fecha) AS fecha, c.name AS propiedad_observada,
       coalesce(
           a.y + (b.y - a.y) * date_diff('month', a.fecha, c.fecha)
               / greatest(date_diff('month', a.fecha, b.fecha), 1),
           a.y, b.y
       ) AS valor
FROM cells c
ASOF LEFT JOIN months a ON c.area = a.area AND c.name = a.name AND c.fecha >= a.fecha
ASOF LEFT JOIN months b ON c.area = b.area AND c.name = b.name AND c.fecha <= b.fecha
