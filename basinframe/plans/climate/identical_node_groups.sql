-- For each node, the first node with the same rain.
-- uses: rain_series
SELECT cuenca, nodo, first(cuenca) OVER copies AS lead_cuenca, first(nodo) OVER copies AS lead_nodo,
       count(*) OVER (PARTITION BY rain) AS group_size
FROM rain_series
WINDOW copies AS (PARTITION BY rain ORDER BY cuenca, nodo)
