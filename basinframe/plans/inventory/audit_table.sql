-- Size, missing cells and repeated rows of each raw record table that has rows.
-- uses: record_cells
SELECT table_name, count(*) AS row_count, max(cardinality(cells))::BIGINT AS column_count,
       sum(cardinality(cells) - list_count(map_values(cells)))::BIGINT AS null_values,
       count(*) - count(DISTINCT map_values(cells)) AS duplicate_rows
FROM record_cells
GROUP BY table_name
