-- Every result as a number.
-- uses: typed_samples
SELECT codigo_muestra, propiedad_observada, resultado, cleaned_value AS valor FROM typed_samples
