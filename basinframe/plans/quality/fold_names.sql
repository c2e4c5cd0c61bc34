-- Spellings and rows per folded watercourse name.
SELECT corriente_norm, count(DISTINCT corriente) AS spellings, count(*) AS row_count,
       count(*) FILTER (upper(corriente) <> corriente_norm) AS accented_rows
FROM (SELECT *, translate(upper(corriente), 'ÁÉÍÓÚ', 'AEIOU') AS corriente_norm FROM lab_samples)
WHERE corriente IS NOT NULL
GROUP BY corriente_norm
