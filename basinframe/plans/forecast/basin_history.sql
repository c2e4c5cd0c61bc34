-- Observed rain, level and storage per basin and month.
-- uses: climate_panel, observed_basin_levels, monthly_volumes
SELECT cuenca, fecha, rain, valorobservado AS level, volume
FROM (
    SELECT cuenca, fecha, favg(precipitacion_mm) AS rain
    FROM climate_panel
    WHERE precipitacion_mm >= 0
    GROUP BY ALL
)
FULL JOIN observed_basin_levels USING (cuenca, fecha)
FULL JOIN (SELECT * FROM monthly_volumes JOIN basins USING (codigoembalse)) USING (cuenca, fecha)
