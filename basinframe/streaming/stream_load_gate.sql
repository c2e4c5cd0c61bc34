-- Missing and excessive values per delivery day.
-- uses: typed_readings
SELECT recibido::DATE AS load_day, count(*) AS row_count,
       4 * count(*) - count(fechaobservacion) - count(valorobservado) - count(latitud)
           - count(longitud) AS null_values,
       count(*) FILTER (valorobservado > 5) AS over_limit, max(valorobservado) AS max_level,
       coalesce(null_values = 0 AND max_level <= 5, false) AS passed
FROM typed_readings
GROUP BY load_day
