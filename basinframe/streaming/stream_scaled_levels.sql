-- Readings received from 2024 on, scaled by their station's earlier extremes.
-- uses: usable_readings
SELECT codigoestacion, fechaobservacion, valorobservado,
       CASE WHEN low = high THEN 0 ELSE (valorobservado - low) / (high - low) END
           AS valorobservado_norm,
       valorobservado < low OR valorobservado > high AS outside_history
FROM usable_readings
LEFT JOIN (
    SELECT codigoestacion, min(valorobservado) AS low, max(valorobservado) AS high
    FROM usable_readings
    WHERE recibido < TIMESTAMP '2024-01-01'
    GROUP BY codigoestacion
) USING (codigoestacion)
WHERE recibido >= TIMESTAMP '2024-01-01'
