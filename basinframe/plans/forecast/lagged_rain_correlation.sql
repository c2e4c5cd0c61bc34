-- Each node's rain against its basin's level up to twelve months later.
-- uses: climate_panel, observed_basin_levels
WITH pairs AS (
    SELECT p.cuenca, nodo, lag_months::INT AS lag_months,
           CASE WHEN precipitacion_mm >= 0 AND readings > 0 THEN precipitacion_mm END AS x,
           CASE WHEN precipitacion_mm >= 0 THEN valorobservado END AS y
    FROM (SELECT *, unnest(range(13)) AS lag_months FROM climate_panel) p
    LEFT JOIN observed_basin_levels o
        ON o.cuenca = p.cuenca AND o.fecha = p.fecha + to_months(lag_months::INT)
    WHERE p.cuenca IN (SELECT cuenca FROM observed_basin_levels)
)
SELECT cuenca, nodo, lag_months, count(x) AS n,
       CASE WHEN min(x) < max(x) AND max(y) - min(y) > 1e-13 THEN corr(x, y) END AS r
FROM pairs
GROUP BY ALL
