-- Twelve-month feature sequences with the next month's scaled level.
-- uses: basin_training_matrix
WITH months AS (
    SELECT cuenca, fecha,
           list(variable_name ORDER BY variable_name) FILTER (NOT is_target) AS feature_names,
           list(valor ORDER BY variable_name) FILTER (NOT is_target) AS step,
           max(valor) FILTER (is_target) AS label
    FROM (SELECT *, variable_name = 'valorobservado_norm' AS is_target FROM basin_training_matrix)
    GROUP BY cuenca, fecha
)
SELECT cuenca, fecha, feature_names, list(step) OVER past AS features, label
FROM months
WINDOW past AS (PARTITION BY cuenca ORDER BY fecha ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 12
