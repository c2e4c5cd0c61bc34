-- Invalid periods and missing or impossible values per node.
-- uses: climate_panel
WITH counts AS (
    SELECT cuenca, nodo, count(*) - count(p.fecha) AS invalid_periods, count(p.fecha) AS valid_rows,
           3 * count(p.fecha) - count(p.precipitacion_mm) - count(p.temp_max_c)
               - count(p.temp_min_c) AS null_values,
           count(*) FILTER (p.precipitacion_mm < 0)
               + count(*) FILTER (p.temp_max_c NOT BETWEEN -90 AND 60)
               + count(*) FILTER (p.temp_min_c NOT BETWEEN -90 AND 60) AS out_of_range,
           count(*) FILTER (p.temp_min_c > p.temp_max_c) AS inverted_rows
    FROM node_climate LEFT JOIN climate_panel p USING (cuenca, nodo, ano_mes)
    GROUP BY cuenca, nodo
)
SELECT *, valid_rows > 0 AND null_values + out_of_range + inverted_rows = 0 AS passed FROM counts
