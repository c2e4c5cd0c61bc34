-- Each node's rain as one list in time order.
-- uses: climate_panel
SELECT cuenca, nodo, list(precipitacion_mm ORDER BY ano_mes) AS rain
FROM climate_panel
GROUP BY cuenca, nodo
