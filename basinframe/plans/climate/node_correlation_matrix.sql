-- Correlations between a basin's series over the months that all its nodes have.
-- uses: climate_values
WITH series AS (
    SELECT cuenca, ano_mes,
           CASE measure_name WHEN 'temp_max_c' THEN 'tmax_' WHEN 'temp_min_c' THEN 'tmin_'
                ELSE 'prec_' END || nodo AS name,
           CASE WHEN count(DISTINCT nodo) OVER (PARTITION BY cuenca, ano_mes)
                     = count(DISTINCT nodo) OVER (PARTITION BY cuenca) THEN valor END AS valor
    FROM climate_values
), names AS (
    SELECT DISTINCT cuenca, name FROM series
), pairs AS (
    SELECT cuenca, a.name AS series_a, b.name AS series_b
    FROM names a JOIN names b USING (cuenca)
    WHERE a.name <= b.name
), measured AS (
    SELECT cuenca, a.name AS series_a, b.name AS series_b, count(*) AS n,
           CASE WHEN min(a.valor) < max(a.valor) AND min(b.valor) < max(b.valor)
                THEN corr(a.valor, b.valor) END AS r
    FROM series a JOIN series b USING (cuenca, ano_mes)
    WHERE a.valor IS NOT NULL AND b.valor IS NOT NULL
    GROUP BY ALL
)
SELECT cuenca, series_a, series_b, coalesce(n, 0) AS n, r
FROM pairs LEFT JOIN measured USING (cuenca, series_a, series_b)
