-- Rows before and after the main filters and the yearly merge.
-- uses: typed_readings, typed_samples, risk_fusion
SELECT 'basin_box' AS stage, count(*) AS rows_before,
       count(*) FILTER (in_study_basin) AS rows_after,
       count(*) FILTER (in_study_basin AND valorobservado IS NULL) AS rows_without_value
FROM typed_readings
UNION ALL
SELECT 'level_limit', count(*), count(*) FILTER (valorobservado <= 5),
       count(*) FILTER (valorobservado <= 5 AND fechaobservacion IS NULL)
FROM typed_readings
WHERE in_study_basin
UNION ALL
SELECT 'watercourse', count(*), count(*) FILTER (on_study_river),
       count(*) FILTER (on_study_river AND plain_value IS NULL)
FROM typed_samples
UNION ALL
SELECT 'yearly_merge', (SELECT count(*) FROM water_risk), count(*), count(*) - count(ph)
FROM risk_fusion
