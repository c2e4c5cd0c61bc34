-- The monthly layers in long form, of every gauged basin and of the study basin as the empty area.
-- uses: climate_master, gap_free_levels, gap_free_quality
WITH climate AS (
    SELECT cuenca, make_date(ano_mes // 100, ano_mes % 100, 1) AS fecha, variable_name, valor
    FROM climate_master
    UNPIVOT (valor FOR variable_name IN (COLUMNS('^prec')))
), stacked AS (
    SELECT * FROM climate
    UNION ALL BY NAME
    SELECT * EXCLUDE (cuenca) FROM climate WHERE cuenca = 'BOGOTA'
    UNION ALL BY NAME
    SELECT cuenca, fecha, variable_name, valor
    FROM gap_free_levels
    UNPIVOT (valor FOR variable_name IN (valorobservado, valorobservado_norm))
    UNION ALL BY NAME
    SELECT cuenca, fecha, 'lab:' || propiedad_observada AS variable_name, valor
    FROM gap_free_quality
)
SELECT CASE WHEN cuenca IS NULL THEN [] ELSE [cuenca] END AS area,
       date_trunc('month', fecha)::DATE AS fecha, variable_name, valor
FROM stacked
WHERE cuenca IS NULL OR cuenca IN (SELECT cuenca FROM gap_free_levels)
