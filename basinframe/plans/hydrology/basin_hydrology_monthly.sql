-- Every basin's gap-free monthly level.
-- uses: gap_free_levels
SELECT * FROM gap_free_levels WHERE cuenca IS NOT NULL
