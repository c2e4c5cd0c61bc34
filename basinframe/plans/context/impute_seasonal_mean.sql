-- Monthly volumes on a common calendar, filled with seasonal and then overall means.
-- uses: monthly_volumes
WITH calendar AS (
    SELECT codigoembalse,
           unnest((
               SELECT generate_series(min(fecha), max(fecha), INTERVAL 1 MONTH) FROM monthly_volumes
           ))::DATE AS fecha
    FROM (SELECT DISTINCT codigoembalse FROM monthly_volumes)
), seasonal AS (
    SELECT *, coalesce(volume, avg(volume) OVER (PARTITION BY codigoembalse, month(fecha))) AS usual
    FROM calendar LEFT JOIN monthly_volumes USING (codigoembalse, fecha)
)
SELECT codigoembalse, fecha,
       coalesce(usual, avg(usual) OVER (PARTITION BY codigoembalse)) AS volumenutildiariomasa,
       CASE WHEN volume IS NOT NULL THEN 'observed' WHEN usual IS NOT NULL THEN 'seasonal'
            ELSE 'overall' END AS origin
FROM seasonal
