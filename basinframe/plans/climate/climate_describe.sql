-- Summary statistics per node and measure.
-- uses: climate_values
SELECT cuenca, nodo, measure_name, count(valor) AS n, avg(valor) AS mean, stddev_samp(valor) AS std,
       min(valor) AS min_value, quantile_cont(valor, 0.25) AS q25, quantile_cont(valor, 0.5) AS q50,
       quantile_cont(valor, 0.75) AS q75, max(valor) AS max_value
FROM climate_values
GROUP BY ALL
