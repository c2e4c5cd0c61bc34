-- The study basin's readings.
-- uses: typed_readings
SELECT codigoestacion, fechaobservacion, valorobservado, latitud, longitud
FROM typed_readings
WHERE in_study_basin
