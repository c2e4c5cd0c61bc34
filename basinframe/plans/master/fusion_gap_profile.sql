-- How the months of each basin's three layers overlap.
-- uses: climate_panel, basin_hydrology_monthly, basin_quality_monthly
WITH covered AS (
    SELECT cuenca, fecha, 'climate' AS layer FROM climate_panel
    UNION SELECT cuenca, fecha, 'level' FROM basin_hydrology_monthly
    UNION SELECT cuenca, fecha, 'quality' FROM basin_quality_monthly
), axis AS (
    SELECT cuenca, date_trunc('month', fecha)::DATE AS fecha, list(layer) AS layers
    FROM covered
    GROUP BY ALL
)
SELECT cuenca, layer, count(*) AS axis_months,
       count(*) FILTER (NOT list_contains(layers, layer)) AS missing_months,
       min(fecha) FILTER (list_contains(layers, layer)) AS first_month,
       max(fecha) FILTER (list_contains(layers, layer)) AS last_month,
       count(*) FILTER (len(layers) = 3) AS common_months
FROM (SELECT *, unnest(['climate', 'level', 'quality']) AS layer FROM axis)
GROUP BY cuenca, layer
