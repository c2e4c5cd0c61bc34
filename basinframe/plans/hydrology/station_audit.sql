-- Unreadable values, repeats and period of record per station.
-- uses: typed_readings
SELECT codigoestacion, count(*) AS row_count,
       4 * count(*) - count(fechaobservacion) - count(valorobservado) - count(latitud)
           - count(longitud) AS null_values,
       count(*) - count(DISTINCT (fechaobservacion, valorobservado, latitud, longitud))
           AS duplicate_rows,
       min(fechaobservacion) AS first_time, max(fechaobservacion) AS last_time
FROM typed_readings
GROUP BY codigoestacion
