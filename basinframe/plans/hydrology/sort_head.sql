-- Each station's five earliest readings.
-- uses: typed_readings
SELECT codigoestacion, row_number() OVER station AS row_no, fechaobservacion, valorobservado
FROM typed_readings
WINDOW station AS (
    PARTITION BY codigoestacion ORDER BY fechaobservacion NULLS LAST, valorobservado NULLS LAST
)
QUALIFY row_no <= 5
