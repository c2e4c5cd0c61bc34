-- The lab table and the records of the first of each set of equal pages.
WITH pages AS (
    SELECT min(pagina_id) AS pagina_id,
           CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS items
    FROM lab_pages
    WHERE http_code = 200
    GROUP BY payload
), keyed AS (
    SELECT *, flatten(list_transform(items, lambda item: json_keys(item))) AS page_keys,
           list_transform(
               ['fecha', 'corriente', 'municipio', 'obse|para', '^\s*resultado\s*$', 'cuenca', 'unidad'],
               lambda pattern: list_filter(page_keys, lambda k: regexp_matches(k, pattern))[1]
           ) AS sources
    FROM pages
), records AS (
    SELECT pagina_id, sources, generate_subscripts(items, 1)::INT AS record_no,
           unnest(items)::MAP(VARCHAR, VARCHAR) AS item
    FROM keyed
    WHERE list_count(sources[1:5]) = 5
), stacked AS (
    SELECT codigo_muestra, NULL::BIGINT AS pagina_id, NULL::INT AS record_no, fecha, cuenca,
           corriente, municipio, propiedad_observada, resultado, unidad
    FROM lab_samples
    UNION ALL
    SELECT NULL, pagina_id, record_no, item[sources[1]], item[sources[6]], item[sources[2]],
           item[sources[3]], item[sources[4]], item[sources[5]], item[sources[7]]
    FROM records
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
         THEN TRY_CAST(fecha AS TIMESTAMP) END AS fecha
)
FROM stacked
