-- A volume for every day of each reservoir's period.
-- uses: daily_volumes
WITH calendar AS (
    SELECT codigoembalse,
           unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM daily_volumes
    GROUP BY codigoembalse
), known AS (
    SELECT * FROM daily_volumes WHERE volume IS NOT NULL
)
SELECT c.*, coalesce(a.volume, b.volume) AS volumenutildiariomasa,
       a.fecha IS DISTINCT FROM c.fecha AS was_missing
FROM calendar c
ASOF LEFT JOIN known a ON c.codigoembalse = a.codigoembalse AND c.fecha >= a.fecha
ASOF LEFT JOIN known b ON c.codigoembalse = b.codigoembalse AND c.fecha <= b.fecha
