-- Every reading, typed, with its verdict.
-- uses: typed_readings
SELECT codigoestacion, fechaobservacion, valorobservado, latitud, longitud, recibido,
       CASE WHEN fechaobservacion IS NULL THEN 'bad_time'
            WHEN latitud IS NULL OR longitud IS NULL OR abs(latitud) > 90 OR abs(longitud) > 180
                THEN 'bad_coordinates'
            WHEN valorobservado IS NULL THEN 'bad_level'
            WHEN valorobservado > 5 THEN 'over_limit'
            ELSE 'accepted' END AS verdict
FROM typed_readings
