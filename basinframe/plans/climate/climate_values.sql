-- The panel with a row per measure.
-- uses: climate_panel
SELECT *
FROM climate_panel
UNPIVOT INCLUDE NULLS (valor FOR measure_name IN (precipitacion_mm, temp_max_c, temp_min_c))
