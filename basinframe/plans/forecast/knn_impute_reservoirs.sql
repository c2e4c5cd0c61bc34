-- Missing volumes as the mean of the five months with the most similar recent rain.
-- uses: months_with_recent_rain
WITH nearest AS (
    SELECT cuenca, gap.fecha, donor.volume
    FROM months_with_recent_rain gap JOIN months_with_recent_rain donor USING (cuenca)
    WHERE gap.volume IS NULL AND donor.volume IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cuenca, gap.fecha
        ORDER BY round((gap.rain - donor.rain) ^ 2 + (gap.rain_before - donor.rain_before) ^ 2, 9),
                 donor.fecha
    ) <= 5
)
SELECT cuenca, fecha, avg(volume) AS volumenutildiariomasa, true AS imputed
FROM nearest
GROUP BY cuenca, fecha
UNION ALL
SELECT cuenca, fecha, volume, false FROM months_with_recent_rain WHERE volume IS NOT NULL
