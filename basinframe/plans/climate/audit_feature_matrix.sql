-- Shape, nulls and out-of-range cells of each basin's two climate matrices.
-- uses: climate_features, climate_master
WITH matrices AS (
    SELECT cuenca, 'climate_master' AS artifact, [*COLUMNS('^prec')] AS cells FROM climate_master
    UNION ALL
    SELECT cuenca, 'climate_features', [*COLUMNS('^prec|^temp')] FROM climate_features
)
SELECT cuenca, artifact, count(*) // max(len(cells)) AS row_count,
       max(len(cells)) AS feature_columns, count(*) - count(cell) AS null_values,
       count(*) FILTER (round(cell, 9) NOT BETWEEN 0 AND 1) AS outside_0_1_range
FROM (SELECT *, unnest(cells) AS cell FROM matrices)
GROUP BY cuenca, artifact
