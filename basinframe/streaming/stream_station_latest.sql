-- Each station's two latest observations.
-- uses: usable_readings
WITH standing AS (
    SELECT DISTINCT ON (codigoestacion, fechaobservacion) *
    FROM usable_readings
    ORDER BY recibido DESC, valorobservado DESC
)
SELECT codigoestacion, fechaobservacion AS last_time, valorobservado AS last_level,
       lead(fechaobservacion) OVER newest AS previous_time,
       lead(valorobservado) OVER newest AS previous_level,
       valorobservado - lead(valorobservado) OVER newest AS level_diff
FROM standing
WINDOW newest AS (PARTITION BY codigoestacion ORDER BY fechaobservacion DESC)
QUALIFY row_number() OVER newest = 1
