-- Each reservoir's correlation with the shared index.
-- uses: monthly_volumes, monthly_study_index
SELECT codigoembalse, count(oni) AS n,
       CASE WHEN min(oni) < max(oni) AND count(DISTINCT volume) FILTER (oni IS NOT NULL) > 1
            THEN corr(volume, oni) END AS r
FROM monthly_volumes LEFT JOIN monthly_study_index USING (fecha)
GROUP BY codigoembalse
