-- The basin months that have rain, as does the month before.
-- uses: basin_history
SELECT h.cuenca, h.fecha, h.rain, earlier.rain AS rain_before, h.volume,
       row_number() OVER (PARTITION BY h.cuenca ORDER BY h.fecha) AS place
FROM basin_history h
JOIN basin_history earlier
    ON earlier.cuenca = h.cuenca AND earlier.fecha + INTERVAL 1 MONTH = h.fecha
WHERE h.rain IS NOT NULL AND earlier.rain IS NOT NULL
