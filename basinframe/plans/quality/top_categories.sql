-- The ten most sampled parameters.
SELECT (row_number() OVER (ORDER BY count(*) DESC, propiedad_observada))::INT AS ranking,
       propiedad_observada, count(*) AS row_count
FROM lab_samples
WHERE propiedad_observada IS NOT NULL
GROUP BY propiedad_observada
QUALIFY ranking <= 10
