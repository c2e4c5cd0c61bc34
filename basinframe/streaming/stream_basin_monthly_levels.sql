-- The mean level per basin and month end.
-- uses: observed_basin_levels
SELECT cuenca, last_day(fecha) AS fecha, readings, valorobservado FROM observed_basin_levels
