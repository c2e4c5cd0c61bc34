-- Monthly station levels on a full calendar.
-- uses: hydrology_incremental_update
SELECT codigoestacion, last_day(fecha) AS fecha, coalesce(readings, 0) AS readings, valorobservado
FROM (
    SELECT codigoestacion,
           unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH))::DATE AS fecha
    FROM hydrology_incremental_update
    GROUP BY codigoestacion
)
LEFT JOIN hydrology_incremental_update USING (codigoestacion, fecha)
