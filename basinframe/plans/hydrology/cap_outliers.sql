-- Levels capped at their station's 99th percentile.
-- uses: typed_readings
SELECT codigoestacion, time_text AS fechaobservacion, valorobservado, cap_value,
       CASE WHEN valorobservado > cap_value THEN cap_value ELSE valorobservado END AS capped_level
FROM typed_readings
JOIN (
    SELECT codigoestacion, quantile_cont(valorobservado, 0.99) AS cap_value
    FROM typed_readings
    GROUP BY codigoestacion
) USING (codigoestacion)
