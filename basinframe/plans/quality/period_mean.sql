-- The mean result per month, municipality and parameter.
-- uses: typed_samples
SELECT date_trunc('month', sampled)::DATE AS fecha, municipio, propiedad_observada,
       avg(cleaned_value) AS valor
FROM typed_samples
WHERE sampled IS NOT NULL AND municipio IS NOT NULL AND propiedad_observada IS NOT NULL
GROUP BY ALL
