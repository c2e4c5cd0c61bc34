-- Every gauged basin's scaled variables.
-- uses: scaled_values
SELECT * FROM scaled_values WHERE cuenca IS NOT NULL
