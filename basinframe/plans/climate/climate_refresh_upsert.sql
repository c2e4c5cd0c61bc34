-- The node table after the latest response for each month has replaced or added its row.
-- uses: climate_panel, climate_ingest
WITH versions AS (
    SELECT * EXCLUDE (fecha) FROM climate_panel
    UNION ALL BY NAME
    SELECT i.*, recibido FROM climate_ingest i JOIN climate_payloads USING (solicitud_id)
)
SELECT cuenca, nodo, ano_mes, precipitacion_mm, temp_max_c, temp_min_c, solicitud_id,
       CASE WHEN solicitud_id IS NULL THEN 'kept'
            WHEN bool_or(solicitud_id IS NULL) OVER month THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM versions
WINDOW month AS (PARTITION BY cuenca, nodo, ano_mes)
QUALIFY row_number() OVER (month ORDER BY recibido DESC NULLS LAST, solicitud_id DESC) = 1
