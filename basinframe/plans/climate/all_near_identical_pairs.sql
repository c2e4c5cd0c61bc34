-- By brute force, every pair of nodes whose rain correlates by 0.99 over 60 months or more.
-- uses: climate_panel
SELECT a.cuenca AS cuenca_a, a.nodo AS nodo_a, b.cuenca AS cuenca_b, b.nodo AS nodo_b,
       count(*) AS n, corr(a.precipitacion_mm, b.precipitacion_mm) AS r
FROM climate_panel a JOIN climate_panel b USING (ano_mes)
WHERE a.precipitacion_mm >= 0 AND b.precipitacion_mm >= 0
  AND (a.cuenca < b.cuenca OR a.cuenca = b.cuenca AND a.nodo < b.nodo)
GROUP BY ALL
HAVING n >= 60 AND r >= 0.99 AND isfinite(r)
   AND min(a.precipitacion_mm) < max(a.precipitacion_mm)
   AND min(b.precipitacion_mm) < max(b.precipitacion_mm)
