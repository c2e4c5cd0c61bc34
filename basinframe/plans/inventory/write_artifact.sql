-- Rows, nulls and characters per year of the lab results, which both exports must reproduce.
-- uses: typed_samples
SELECT unnest(['parquet', 'csv']) AS file_format, *
FROM (
    SELECT coalesce(year(sampled), 0)::INT AS a_o, count(*) AS row_count,
           (9 * count(*) - count(codigo_muestra) - sum(list_count(texts)))::BIGINT AS null_values,
           coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars
    FROM (
        SELECT *, [fecha, cuenca, corriente, municipio, propiedad_observada, resultado, unidad,
                   observaciones] AS texts
        FROM typed_samples
    )
    GROUP BY ALL
)
