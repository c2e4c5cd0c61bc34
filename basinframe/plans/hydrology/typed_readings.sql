-- The gauge feed with its four text fields parsed.
WITH parsed AS (
    SELECT *, list_transform(
               [valorobservado, latitud, longitud],
               lambda x: CASE
                   WHEN regexp_full_match(x, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                        AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
           ) AS numbers
    FROM river_levels
)
SELECT codigoestacion,
       CASE WHEN regexp_full_match(
                fechaobservacion, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?'
            ) THEN TRY_CAST(fechaobservacion AS TIMESTAMP) END AS fechaobservacion,
       numbers[1] AS valorobservado, numbers[2] AS latitud, numbers[3] AS longitud, recibido,
       fechaobservacion AS time_text,
       numbers[2] BETWEEN 4.0 AND 5.5 AND numbers[3] BETWEEN -74.5 AND -73.5 AS in_study_basin
FROM parsed
