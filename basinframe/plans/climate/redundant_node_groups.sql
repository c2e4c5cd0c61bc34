-- Nodes connected by chains of near-identical neighbours.
-- uses: all_near_identical_pairs
WITH RECURSIVE links AS (
    SELECT [cuenca_a, nodo_a] AS one, [cuenca_b, nodo_b] AS other
    FROM all_near_identical_pairs
    LEFT JOIN basins a ON a.cuenca = cuenca_a
    LEFT JOIN basins b ON b.cuenca = cuenca_b
    WHERE cuenca_a = cuenca_b
       OR greatest(a.lat_min, b.lat_min) <= least(a.lat_max, b.lat_max)
          AND greatest(a.lon_min, b.lon_min) <= least(a.lon_max, b.lon_max)
          AND a.cuenca IS NOT NULL AND b.cuenca IS NOT NULL
), reach AS (
    SELECT DISTINCT cuenca, nodo, [cuenca, nodo] AS reached FROM node_climate
    UNION
    SELECT cuenca, nodo, other
    FROM reach
    JOIN (SELECT one, other FROM links UNION ALL SELECT other, one FROM links) ON one = reached
)
SELECT cuenca, nodo, min(reached)[1] AS lead_cuenca, min(reached)[2] AS lead_nodo,
       count(*) AS group_size
FROM reach
GROUP BY cuenca, nodo
