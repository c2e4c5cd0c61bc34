-- Interpolated and scaled monthly levels of every basin, and of the study box as basin null.
-- uses: observed_basin_levels
WITH observed AS (
    SELECT [cuenca] AS area, * EXCLUDE (cuenca) FROM observed_basin_levels
    UNION ALL
    SELECT [], month_start, count(*), favg(valorobservado)
    FROM usable_readings
    WHERE in_study_basin
    GROUP BY month_start
), calendar AS (
    SELECT area, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM observed
    GROUP BY area
), filled AS (
    SELECT c.area, c.fecha, CASE WHEN a.fecha = c.fecha THEN a.readings ELSE 0 END AS readings,
           a.valorobservado + (b.valorobservado - a.valorobservado)
               * date_diff('month', a.fecha, c.fecha)
               / greatest(date_diff('month', a.fecha, b.fecha), 1) AS y
    FROM calendar c
    ASOF JOIN observed a ON c.area = a.area AND c.fecha >= a.fecha
    ASOF JOIN observed b ON c.area = b.area AND c.fecha <= b.fecha
)
SELECT area[1] AS cuenca, last_day(fecha) AS fecha, readings, y AS valorobservado,
       CASE WHEN max(y) OVER basin - min(y) OVER basin < 1e-13 THEN 0
            ELSE (y - min(y) OVER basin) / (max(y) OVER basin - min(y) OVER basin)
       END AS valorobservado_norm
FROM filled
WINDOW basin AS (PARTITION BY area)
