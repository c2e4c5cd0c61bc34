-- The study basin's scaled variables.
-- uses: scaled_values
SELECT fecha, variable_name, valor FROM scaled_values WHERE cuenca IS NULL
