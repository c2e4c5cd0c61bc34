-- The variables that correlate most and least with the river level.
-- uses: training_matrix
WITH correlations AS (
    SELECT x.variable_name, corr(x.valor, y.valor) AS r
    FROM training_matrix x JOIN training_matrix y USING (fecha)
    WHERE y.variable_name = 'valorobservado'
    GROUP BY x.variable_name
    HAVING min(x.valor) < max(x.valor) AND min(y.valor) < max(y.valor)
), ranked AS (
    SELECT (row_number() OVER (ORDER BY round(r, 9) DESC, variable_name))::INT AS ranking, *
    FROM correlations
)
(SELECT 'top' AS side, * FROM ranked ORDER BY ranking LIMIT 6)
UNION ALL
(SELECT 'bottom', * FROM ranked ORDER BY ranking DESC LIMIT 5)
