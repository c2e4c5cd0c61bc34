-- The fused variables with the imputed ocean index and reservoir storage.
-- uses: fused_values, monthly_study_index, monthly_volumes
WITH codes AS (
    SELECT [cuenca] AS area, codigoembalse FROM basins UNION ALL SELECT [], 'AGREGADO_BOGOTA'
), context AS (
    SELECT area, fecha, oni,
           coalesce(volume, avg(volume) OVER (PARTITION BY area, month(fecha))) AS volume
    FROM (SELECT DISTINCT area, fecha FROM fused_values)
    JOIN codes USING (area)
    LEFT JOIN monthly_study_index USING (fecha)
    LEFT JOIN monthly_volumes USING (codigoembalse, fecha)
)
SELECT * FROM fused_values
UNION ALL
SELECT area, fecha, 'oni',
       coalesce(oni, (SELECT avg(oni) FROM climate_index_monthly WHERE archivo = 'oni.txt'))
FROM context
UNION ALL
SELECT area, fecha, 'volumenutildiariomasa', coalesce(volume, avg(volume) OVER (PARTITION BY area))
FROM context
