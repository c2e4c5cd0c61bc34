-- Numeric levels per station and year, with zeros.
-- uses: typed_readings
WITH counts AS (
    SELECT codigoestacion, year(fechaobservacion)::INT AS a_o, count(valorobservado) AS n
    FROM typed_readings
    WHERE fechaobservacion IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT codigoestacion, unnest((SELECT list(DISTINCT a_o) FROM counts)) AS a_o
    FROM (SELECT DISTINCT codigoestacion FROM counts)
)
SELECT codigoestacion, a_o, coalesce(n, 0) AS level_values
FROM cells LEFT JOIN counts USING (codigoestacion, a_o)
