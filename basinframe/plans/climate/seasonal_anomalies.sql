-- Each value against its node's mean for that calendar month.
-- uses: climate_values
WITH seasons AS (
    SELECT *, avg(valor) OVER season AS seasonal_mean, stddev_pop(valor) OVER season AS sigma,
           min(valor) OVER season = max(valor) OVER season AS constant
    FROM climate_values
    WHERE valor <> -999
    WINDOW season AS (PARTITION BY cuenca, nodo, measure_name, ano_mes % 100)
)
SELECT cuenca, nodo, ano_mes, measure_name, valor, seasonal_mean,
       CASE WHEN constant THEN 0 ELSE valor - seasonal_mean END AS anomaly,
       CASE WHEN constant THEN 0 ELSE (valor - seasonal_mean) / sigma END AS anomaly_z
FROM seasons
