-- Each reservoir's period and range of volumes.
-- uses: typed_volumes
SELECT codigoembalse, min(fecha) AS first_day, max(fecha) AS last_day, min(volume) AS min_volume,
       max(volume) AS max_volume
FROM typed_volumes
GROUP BY codigoembalse
