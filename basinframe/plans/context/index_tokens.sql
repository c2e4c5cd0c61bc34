-- The tokens of each index line, as text and as numbers.
SELECT archivo, formato, linea_no, regexp_extract_all(linea, '\S+') AS tokens,
       list_transform(
           tokens,
           lambda x: CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                               AND isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END
       ) AS numbers
FROM index_lines
