-- The error of four estimates of each observed volume that use only the basin's other years.
-- uses: months_with_recent_rain
WITH pairs AS (
    SELECT cuenca, gap.fecha, gap.volume AS actual, donor.volume, donor.place - gap.place AS ahead,
           month(donor.fecha) = month(gap.fecha) AS same_season,
           round((gap.rain - donor.rain) ^ 2 + (gap.rain_before - donor.rain_before) ^ 2, 9) AS far
    FROM months_with_recent_rain gap
    LEFT JOIN (SELECT cuenca AS basin, * EXCLUDE (cuenca) FROM months_with_recent_rain) donor
        ON basin = cuenca AND donor.volume IS NOT NULL AND year(donor.fecha) <> year(gap.fecha)
    WHERE gap.volume IS NOT NULL
), hidden AS (
    SELECT cuenca, fecha, actual, avg(volume) AS overall_mean,
           avg(volume) FILTER (same_season) AS seasonal_mean,
           list_avg(list(volume ORDER BY far, ahead)[:5]) AS nearest_rain,
           max(ahead) FILTER (ahead < 0) AS x0, arg_max(volume, ahead) FILTER (ahead < 0) AS y0,
           min(ahead) FILTER (ahead > 0) AS x1, arg_min(volume, ahead) FILTER (ahead > 0) AS y1
    FROM pairs
    GROUP BY ALL
)
SELECT cuenca, method, count(estimate) AS months, sqrt(avg((estimate - actual) ^ 2)) AS rmse
FROM (SELECT *, coalesce(y0 - (y1 - y0) * x0 / (x1 - x0), y0, y1) AS linear FROM hidden)
UNPIVOT INCLUDE NULLS (estimate FOR method IN (overall_mean, seasonal_mean, linear, nearest_rain))
GROUP BY ALL
