-- The node table's real months, dated, with NaN and infinities as null.
SELECT cuenca, nodo, ano_mes,
       try_strptime(ano_mes::VARCHAR, '%Y%m')::DATE AS fecha,
       CASE WHEN isfinite(precipitacion_mm) THEN precipitacion_mm END AS precipitacion_mm,
       CASE WHEN isfinite(temp_max_c) THEN temp_max_c END AS temp_max_c,
       CASE WHEN isfinite(temp_min_c) THEN temp_min_c END AS temp_min_c
FROM node_climate
WHERE ano_mes BETWEEN 100000 AND 999999 AND ano_mes % 100 BETWEEN 1 AND 12
