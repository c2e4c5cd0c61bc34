-- The audits of the study basin's artifacts.
-- uses: climate_master, hydrology_monthly, quality_monthly, climate_index_monthly
WITH audits AS (
    SELECT 'climate_master' AS artifact,
           MAP {
               'rows': count(DISTINCT ano_mes), 'feature_columns': 8, 'expected_feature_columns': 8,
               'null_values': count(*) - count(cell),
               'outside_0_1_range': count(*) FILTER (cell NOT BETWEEN 0 AND 1)
           } AS metrics
    FROM climate_master
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^prec')))
    WHERE cuenca = 'BOGOTA'
    UNION ALL
    SELECT 'hydrology_monthly',
           MAP {
               'rows': count(*), 'columns': 3,
               'null_values': 2 * count(*) - count(valorobservado) - count(valorobservado_norm),
               'duplicate_rows': count(*) - count(DISTINCT fechaobservacion)
           }
    FROM hydrology_monthly
    UNION ALL
    SELECT 'quality_monthly',
           MAP {
               'rows': count(DISTINCT fecha), 'columns': 1 + count(DISTINCT propiedad_observada),
               'null_values': count(*) - count(valor),
               'duplicate_rows': count(*) - count(DISTINCT (fecha, propiedad_observada))
           }
    FROM quality_monthly
    UNION ALL
    SELECT 'climate_index_monthly',
           MAP {
               'rows': count(*), 'columns': 2, 'null_values': count(*) - count(oni),
               'duplicate_rows': count(*) - count(DISTINCT (fecha, oni))
           }
    FROM climate_index_monthly
    WHERE archivo = 'oni.txt'
)
SELECT artifact, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS metric_value
FROM audits
