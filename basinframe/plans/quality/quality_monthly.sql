-- The study river's gap-free series of its top parameters.
-- uses: gap_free_quality
SELECT fecha, propiedad_observada, valor FROM gap_free_quality WHERE cuenca IS NULL
