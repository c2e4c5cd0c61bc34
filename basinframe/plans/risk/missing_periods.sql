-- The years that each municipality lacks.
-- uses: municipal_rows
SELECT municipiocodigo,
       unnest((SELECT generate_series(min(a_o), max(a_o)) FROM municipal_rows)) AS a_o
FROM municipal_rows
EXCEPT
SELECT municipiocodigo, a_o FROM municipal_rows
