-- Standard scores within each node.
-- uses: climate_values
WITH scores AS (
    SELECT *, CASE WHEN min(valor) OVER node = max(valor) OVER node THEN valor - valor
                   ELSE (valor - avg(valor) OVER node) / stddev_pop(valor) OVER node END AS z
    FROM climate_values
    WINDOW node AS (PARTITION BY cuenca, nodo, measure_name)
)
SELECT cuenca, nodo, ano_mes,
       max(z) FILTER (measure_name = 'precipitacion_mm') AS precipitacion_mm_z,
       max(z) FILTER (measure_name = 'temp_max_c') AS temp_max_c_z,
       max(z) FILTER (measure_name = 'temp_min_c') AS temp_min_c_z
FROM scores
GROUP BY ALL
