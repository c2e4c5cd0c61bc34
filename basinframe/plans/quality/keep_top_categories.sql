-- The rows of each basin's ten most sampled parameters.
SELECT *
FROM lab_samples
SEMI JOIN (
    SELECT cuenca, propiedad_observada
    FROM lab_samples
    WHERE propiedad_observada IS NOT NULL
    GROUP BY cuenca, propiedad_observada
    QUALIFY rank() OVER (PARTITION BY cuenca ORDER BY count(*) DESC, propiedad_observada) <= 10
) USING (cuenca, propiedad_observada)
