-- Pairs of nodes with the same rain at every position.
-- uses: rain_series
SELECT a.cuenca AS cuenca_a, a.nodo AS nodo_a, b.cuenca AS cuenca_b, b.nodo AS nodo_b,
       len(a.rain) AS series_length
FROM rain_series a
JOIN rain_series b ON a.rain IS NOT DISTINCT FROM b.rain
WHERE (a.cuenca, a.nodo) < (b.cuenca, b.nodo)
