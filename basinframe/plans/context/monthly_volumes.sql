-- The mean volume per reservoir and month that has one.
-- uses: typed_volumes
SELECT codigoembalse, date_trunc('month', fecha)::DATE AS fecha, favg(volume) AS volume
FROM typed_volumes
WHERE fecha IS NOT NULL AND volume IS NOT NULL
GROUP BY ALL
