-- Correlations between the variables of each basin.
-- uses: basin_training_matrix
SELECT cuenca, a.variable_name AS variable_a, b.variable_name AS variable_b,
       count(a.valor + b.valor) AS n,
       CASE WHEN min(a.valor) < max(a.valor) AND min(b.valor) < max(b.valor)
            THEN corr(a.valor, b.valor) END AS r
FROM basin_training_matrix a JOIN basin_training_matrix b USING (cuenca, fecha)
WHERE a.variable_name <= b.variable_name
GROUP BY ALL
