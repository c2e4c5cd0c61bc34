-- Municipalities and parameters per watercourse.
SELECT DISTINCT corriente, column_name, distinct_value
FROM lab_samples
UNPIVOT (distinct_value FOR column_name IN (municipio, propiedad_observada))
WHERE corriente IS NOT NULL
