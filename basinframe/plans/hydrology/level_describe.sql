-- Summary statistics of three populations of levels.
-- uses: typed_readings
WITH levels AS (
    SELECT 'all' AS population, valorobservado AS x FROM typed_readings
    UNION ALL
    SELECT 'basin', valorobservado FROM typed_readings WHERE in_study_basin
    UNION ALL
    SELECT 'basin_clean', valorobservado
    FROM typed_readings
    WHERE in_study_basin AND valorobservado <= 5
    UNION ALL
    SELECT unnest(['all', 'basin', 'basin_clean']), NULL
)
SELECT population, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
       max(x) AS max_value
FROM levels
GROUP BY population
