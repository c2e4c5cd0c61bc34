-- Rain and level scaled by each basin's months before 2024.
-- uses: basin_history
WITH months AS (
    SELECT *, CASE WHEN fecha < DATE '2024-01-01' THEN 'train' ELSE 'validation' END AS side
    FROM basin_history
    WHERE rain IS NOT NULL AND level IS NOT NULL
), limits AS (
    SELECT cuenca, min(rain) AS rain_low, max(rain) - min(rain) AS rain_range,
           min(level) AS level_low, max(level) - min(level) AS level_range
    FROM months
    WHERE side = 'train'
    GROUP BY cuenca
)
SELECT cuenca, fecha, side,
       CASE WHEN rain_range < 1e-13 THEN 0 ELSE (rain - rain_low) / rain_range END AS feature_rain,
       CASE WHEN level_range < 1e-13 THEN 0 ELSE (level - level_low) / level_range END
           AS target_level
FROM months LEFT JOIN limits USING (cuenca)
