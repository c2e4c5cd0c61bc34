-- Every variable on every month of its area, filled forward and then backward.
-- uses: layer_values
WITH cells AS (
    SELECT *
    FROM (SELECT DISTINCT area, fecha FROM layer_values)
    JOIN (SELECT DISTINCT area, variable_name FROM layer_values) USING (area)
)
SELECT c.*, coalesce(a.valor, b.valor) AS valor
FROM cells c
ASOF LEFT JOIN layer_values a
    ON c.area = a.area AND c.variable_name = a.variable_name AND c.fecha >= a.fecha
ASOF LEFT JOIN layer_values b
    ON c.area = b.area AND c.variable_name = b.variable_name AND c.fecha <= b.fecha
