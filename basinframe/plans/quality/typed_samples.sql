-- Lab results with their time, their value as written, and their value once cleaned.
WITH parsed AS (
    SELECT *, list_transform(
               [resultado, translate(resultado, ',<>', '.')],
               lambda x: CASE
                   WHEN regexp_full_match(x, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                        AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
           ) AS numbers
    FROM lab_samples
)
SELECT * EXCLUDE (numbers), numbers[1] AS plain_value, numbers[2] AS cleaned_value,
       CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
            THEN TRY_CAST(fecha AS TIMESTAMP) END AS sampled,
       contains(upper(corriente), 'BOGOTA') AS on_study_river
FROM parsed
