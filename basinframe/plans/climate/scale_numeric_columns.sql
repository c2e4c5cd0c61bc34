-- The three measures scaled over the whole table, with missing values as 0.
WITH filled AS (
    SELECT cuenca, nodo, ano_mes,
           CASE WHEN isfinite(precipitacion_mm) THEN precipitacion_mm ELSE 0 END AS rain,
           CASE WHEN isfinite(temp_max_c) THEN temp_max_c ELSE 0 END AS high,
           CASE WHEN isfinite(temp_min_c) THEN temp_min_c ELSE 0 END AS low
    FROM node_climate
)
SELECT cuenca, nodo, ano_mes,
       coalesce((rain - min(rain) OVER ()) / nullif(max(rain) OVER () - min(rain) OVER (), 0), 0)
           AS precipitacion_mm,
       coalesce((high - min(high) OVER ()) / nullif(max(high) OVER () - min(high) OVER (), 0), 0)
           AS temp_max_c,
       coalesce((low - min(low) OVER ()) / nullif(max(low) OVER () - min(low) OVER (), 0), 0)
           AS temp_min_c
FROM filled
