-- The study river's records in usable pages.
WITH pages AS (
    SELECT pagina_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS items
    FROM lab_pages
    WHERE http_code = 200
), keyed AS (
    SELECT *, flatten(list_transform(items, lambda item: json_keys(item))) AS page_keys,
           list_transform(
               ['fecha', 'corriente', 'municipio', 'obse|para', '^\s*resultado\s*$'],
               lambda pattern: list_filter(page_keys, lambda k: regexp_matches(k, pattern))[1]
           ) AS sources
    FROM pages
), records AS (
    SELECT pagina_id, sources, generate_subscripts(items, 1)::INT AS record_no,
           unnest(items)::MAP(VARCHAR, VARCHAR) AS item
    FROM keyed
    WHERE list_count(sources) = 5
)
SELECT pagina_id, record_no, item[sources[1]] AS fecha, item[sources[2]] AS corriente,
       item[sources[3]] AS municipio, item[sources[4]] AS propiedad_observada,
       item[sources[5]] AS resultado
FROM records
WHERE contains(upper(corriente), 'BOGOTA')
