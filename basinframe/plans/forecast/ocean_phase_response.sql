-- Each basin's mean anomalies in the months of each ocean phase.
-- uses: monthly_study_index, basin_history
WITH anomalies AS (
    SELECT fecha, oni - avg(oni) OVER (PARTITION BY month(fecha)) AS anomaly FROM monthly_study_index
), smoothed AS (
    SELECT a.fecha, round(avg(b.anomaly), 9) AS mean
    FROM anomalies a JOIN anomalies b ON abs(date_diff('month', a.fecha, b.fecha)) <= 1
    GROUP BY ALL
), spells AS (
    SELECT a.fecha AS first_month, CASE WHEN min(b.mean) >= 0.5 THEN 'nino' ELSE 'nina' END AS phase
    FROM smoothed a JOIN smoothed b ON date_diff('month', a.fecha, b.fecha) BETWEEN 0 AND 4
    GROUP BY a.fecha
    HAVING count(*) = 5 AND (min(b.mean) >= 0.5 OR max(b.mean) <= -0.5)
), phases AS (
    SELECT DISTINCT fecha, coalesce(phase, 'neutral') AS ocean_phase
    FROM smoothed LEFT JOIN spells ON date_diff('month', first_month, fecha) BETWEEN 0 AND 4
), departures AS (
    SELECT *, valor - favg(valor) OVER (PARTITION BY cuenca, variable_name, month(fecha)) AS anomaly
    FROM basin_history UNPIVOT (valor FOR variable_name IN (rain, level, volume))
    WHERE cuenca IN (SELECT cuenca FROM basins)
)
SELECT cuenca, variable_name, ocean_phase, count(*) AS month_count, favg(anomaly) AS mean_anomaly
FROM departures JOIN phases USING (fecha)
GROUP BY ALL
