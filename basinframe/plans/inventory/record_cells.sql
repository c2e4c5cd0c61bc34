-- Every row of the raw record tables as a map of its cells, with a floating-point NaN as null.
WITH records AS (
    SELECT 'river_levels' AS table_name, to_json(t) AS record FROM river_levels t
    UNION ALL SELECT 'lab_samples', to_json(t) FROM lab_samples t
    UNION ALL SELECT 'node_climate', to_json(t) FROM node_climate t
    UNION ALL SELECT 'reservoir_volumes', to_json(t) FROM reservoir_volumes t
    UNION ALL SELECT 'water_risk', to_json(t) FROM water_risk t
    UNION ALL SELECT 'tap_samples', to_json(t) FROM tap_samples t
)
SELECT table_name,
       map(
           json_keys(record),
           list_transform(
               json_extract(record, '$.*')::VARCHAR[],
               lambda cell: CASE WHEN cell NOT IN ('null', 'NaN') THEN cell END
           )
       ) AS cells
FROM records
