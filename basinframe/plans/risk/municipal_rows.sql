-- The rows of one municipality and year.
SELECT *
FROM water_risk
WHERE municipiocodigo IS NOT NULL AND a_o IS NOT NULL AND municipio IS DISTINCT FROM '#TODOS'
