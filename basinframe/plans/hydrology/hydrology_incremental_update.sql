-- Monthly station levels as one load of everything would give them.
-- uses: usable_readings
SELECT codigoestacion, month_start AS fecha, count(*) AS readings,
       avg(valorobservado) AS valorobservado, max(recibido) AS last_recibido
FROM usable_readings
GROUP BY ALL
