-- The mean risk per municipality and year.
-- uses: municipal_rows
SELECT municipiocodigo, a_o, avg(irca) AS risk FROM municipal_rows WHERE isfinite(irca) GROUP BY ALL
