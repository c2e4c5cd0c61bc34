-- Summary statistics per monthly index file.
-- uses: climate_index_monthly
SELECT archivo, count(*) AS n, avg(oni) AS mean, stddev_samp(oni) AS std, min(oni) AS min_value,
       quantile_cont(oni, 0.25) AS q25, quantile_cont(oni, 0.5) AS q50,
       quantile_cont(oni, 0.75) AS q75, max(oni) AS max_value
FROM climate_index_monthly
GROUP BY archivo
