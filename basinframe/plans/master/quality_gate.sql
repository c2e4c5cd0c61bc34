-- Five rules on each basin's layers.
-- uses: climate_panel, basin_hydrology_monthly, basin_quality_monthly
WITH levels AS (
    SELECT cuenca, max(valorobservado) AS highest, count(*) FILTER (readings = 0) AS gaps,
           count(*) - count(*) FILTER (valorobservado_norm BETWEEN 0 AND 1) AS unscaled
    FROM basin_hydrology_monthly
    GROUP BY cuenca
), findings AS (
    SELECT cuenca, highest AS level_max, coalesce(gaps, 0) AS level_gaps,
           coalesce(unscaled, 0) AS level_range,
           (SELECT 2 * count(DISTINCT nodo) FROM climate_panel WHERE cuenca = b.cuenca)
               AS climate_columns,
           (SELECT count(DISTINCT propiedad_observada) FROM basin_quality_monthly
            WHERE cuenca = b.cuenca) AS quality_columns
    FROM basins b LEFT JOIN levels USING (cuenca)
)
SELECT cuenca, rule_name, observed,
       CASE rule_name WHEN 'climate_columns' THEN observed = 8
                      WHEN 'quality_columns' THEN observed = 10
                      WHEN 'level_max' THEN coalesce(observed <= 5, false)
                      ELSE observed = 0 END AS passed
FROM findings
UNPIVOT INCLUDE NULLS (observed FOR rule_name IN (COLUMNS(* EXCLUDE (cuenca))))
