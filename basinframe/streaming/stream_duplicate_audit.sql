-- Observations that were delivered more than once.
-- uses: typed_readings
SELECT codigoestacion, fechaobservacion, count(*) AS deliveries, min(recibido) AS first_recibido,
       max(recibido) AS last_recibido, count(DISTINCT valorobservado) > 1 AS conflicting
FROM typed_readings
WHERE fechaobservacion IS NOT NULL
GROUP BY codigoestacion, fechaobservacion
HAVING deliveries > 1
