-- The study basin's gap-free monthly level.
-- uses: gap_free_levels
SELECT fecha AS fechaobservacion, valorobservado, valorobservado_norm
FROM gap_free_levels
WHERE cuenca IS NULL
