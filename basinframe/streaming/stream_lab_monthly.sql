-- The study river's mean result per month and parameter, from landed pages.
-- uses: lab_page_extract
WITH typed AS (
    SELECT propiedad_observada, TRY_CAST(fecha AS TIMESTAMP) AS sampled,
           translate(resultado, ',<>', '.') AS cleaned,
           CASE WHEN regexp_full_match(cleaned, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN TRY_CAST(cleaned AS DOUBLE) END AS number
    FROM lab_page_extract
    WHERE regexp_full_match(fecha, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
)
SELECT date_trunc('month', sampled)::DATE AS fecha, propiedad_observada,
       count(*) FILTER (isfinite(number)) AS result_count,
       avg(number) FILTER (isfinite(number)) AS valor
FROM typed
WHERE sampled IS NOT NULL AND propiedad_observada IS NOT NULL
GROUP BY ALL
