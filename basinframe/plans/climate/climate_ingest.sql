-- The months in usable climate responses.
WITH bodies AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload -> '$.properties.parameter' END AS body
    FROM climate_payloads
    WHERE http_code = 200
), cells AS (
    SELECT solicitud_id, cuenca, nodo, code, entry.key AS period,
           CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN TRY_CAST(entry.value AS DOUBLE) END AS number
    FROM bodies, unnest(['PRECTOTCORR', 'T2M_MAX', 'T2M_MIN']) AS codes(code),
         json_each(json_extract(body, code)) AS entry
    WHERE json_type(body, 'PRECTOTCORR') = 'OBJECT' AND json_type(body, 'T2M_MAX') = 'OBJECT'
      AND json_type(body, 'T2M_MIN') = 'OBJECT'
)
SELECT solicitud_id, cuenca, nodo, period::BIGINT AS ano_mes,
       max(number) FILTER (code = 'PRECTOTCORR') AS precipitacion_mm,
       max(number) FILTER (code = 'T2M_MAX') AS temp_max_c,
       max(number) FILTER (code = 'T2M_MIN') AS temp_min_c
FROM cells
WHERE regexp_full_match(period, '\d{4}(0[1-9]|1[0-2])')
GROUP BY ALL
