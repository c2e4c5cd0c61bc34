-- The mean volume per reservoir and reported day.
-- uses: typed_volumes
SELECT codigoembalse, fecha, avg(volume) AS volume
FROM typed_volumes
WHERE fecha IS NOT NULL
GROUP BY ALL
