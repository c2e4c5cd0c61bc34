-- The shared index by month start.
-- uses: climate_index_monthly
SELECT date_trunc('month', fecha)::DATE AS fecha, avg(oni) AS oni
FROM climate_index_monthly
WHERE archivo = 'oni.txt'
GROUP BY ALL
