-- The mean level per basin and month with readings.
-- uses: usable_readings
SELECT cuenca, month_start AS fecha, count(*) AS readings, favg(valorobservado) AS valorobservado
FROM usable_readings
JOIN basins ON latitud BETWEEN lat_min AND lat_max AND longitud BETWEEN lon_min AND lon_max
GROUP BY ALL
