-- Each dated reading with the level before it.
-- uses: typed_readings
SELECT codigoestacion, row_number() OVER station AS row_no, fechaobservacion, valorobservado,
       lag(valorobservado) OVER station AS level_lag1,
       valorobservado - lag(valorobservado) OVER station AS level_diff
FROM typed_readings
WHERE fechaobservacion IS NOT NULL
WINDOW station AS (PARTITION BY codigoestacion ORDER BY fechaobservacion, valorobservado NULLS LAST)
