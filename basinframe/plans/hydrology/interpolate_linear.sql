-- Each station's observation times, with unknown levels interpolated by position.
-- uses: typed_readings
WITH points AS (
    SELECT codigoestacion, fechaobservacion, avg(valorobservado) FILTER (valorobservado <= 5) AS y,
           row_number() OVER (PARTITION BY codigoestacion ORDER BY fechaobservacion) AS x
    FROM typed_readings
    WHERE fechaobservacion IS NOT NULL
    GROUP BY codigoestacion, fechaobservacion
), known AS (
    SELECT * FROM points WHERE y IS NOT NULL
)
SELECT p.codigoestacion, p.fechaobservacion,
       coalesce(p.y, a.y + (b.y - a.y) * (p.x - a.x) / (b.x - a.x), a.y, b.y) AS valorobservado,
       p.y IS NULL AS was_missing
FROM points p
ASOF LEFT JOIN known a ON p.codigoestacion = a.codigoestacion AND p.x > a.x
ASOF LEFT JOIN known b ON p.codigoestacion = b.codigoestacion AND p.x < b.x
