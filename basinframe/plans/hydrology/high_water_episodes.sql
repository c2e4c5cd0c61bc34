-- Runs of standing readings above their station's 95th percentile.
-- uses: usable_readings
WITH standing AS (
    SELECT codigoestacion, fechaobservacion AS observed, valorobservado AS level
    FROM usable_readings
    QUALIFY row_number() OVER (
        PARTITION BY codigoestacion, fechaobservacion ORDER BY recibido DESC, valorobservado DESC
    ) = 1
), covering AS (
    SELECT codigoestacion, level
    FROM standing
    QUALIFY 100 * count(*) OVER (PARTITION BY codigoestacion ORDER BY level)
        >= 95 * count(*) OVER (PARTITION BY codigoestacion)
), numbered AS (
    SELECT *, count_if(level <= threshold) OVER (PARTITION BY codigoestacion ORDER BY observed) AS run
    FROM standing
    JOIN (SELECT codigoestacion, min(level) AS threshold FROM covering GROUP BY ALL)
        USING (codigoestacion)
)
SELECT codigoestacion, min(observed) AS start_time, max(observed) AS end_time, count(*) AS readings,
       threshold AS threshold_level, max(level) AS peak_level,
       first(observed ORDER BY level DESC, observed) AS peak_time
FROM numbered
WHERE level > threshold
GROUP BY codigoestacion, threshold, run
