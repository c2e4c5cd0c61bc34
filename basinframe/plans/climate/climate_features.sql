-- Changes and lagged rain per node, with levels scaled within the basin.
-- uses: climate_panel
WITH steps AS (
    SELECT cuenca, nodo, ano_mes, fecha,
           coalesce(precipitacion_mm, 0) AS rain,
           coalesce(temp_max_c, 0) AS high,
           coalesce(temp_min_c, 0) AS low,
           coalesce(lag(precipitacion_mm) OVER node, 0) AS past,
           precipitacion_mm - lag(precipitacion_mm) OVER node AS precipitacion_mm_diff,
           temp_max_c - lag(temp_max_c) OVER node AS temp_max_c_diff,
           temp_min_c - lag(temp_min_c) OVER node AS temp_min_c_diff
    FROM climate_panel
    WINDOW node AS (PARTITION BY cuenca, nodo ORDER BY ano_mes)
)
SELECT cuenca, nodo, ano_mes, fecha,
       coalesce((rain - min(rain) OVER b) / nullif(max(rain) OVER b - min(rain) OVER b, 0), 0)
           AS precipitacion_mm,
       coalesce((high - min(high) OVER b) / nullif(max(high) OVER b - min(high) OVER b, 0), 0)
           AS temp_max_c,
       coalesce((low - min(low) OVER b) / nullif(max(low) OVER b - min(low) OVER b, 0), 0)
           AS temp_min_c,
       coalesce((past - min(past) OVER b) / nullif(max(past) OVER b - min(past) OVER b, 0), 0)
           AS prec_lag1,
       precipitacion_mm_diff, temp_max_c_diff, temp_min_c_diff
FROM steps
WINDOW b AS (PARTITION BY cuenca)
