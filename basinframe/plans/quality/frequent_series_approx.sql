-- Pairs of watercourse and parameter with at least 0.2% of the rows.
SELECT corriente, propiedad_observada, count(*) AS row_estimate
FROM lab_samples
WHERE corriente IS NOT NULL AND propiedad_observada IS NOT NULL
GROUP BY corriente, propiedad_observada
QUALIFY count(*) / sum(count(*)) OVER () >= 0.002
