-- Every basin's gap-free series of its top parameters.
-- uses: gap_free_quality
SELECT * FROM gap_free_quality WHERE cuenca IS NOT NULL
