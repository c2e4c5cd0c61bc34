-- Missing cells per column of each raw record table that has rows.
-- uses: record_cells
SELECT table_name, cell.key AS column_name, count(*) - count(cell.value) AS null_values,
       count(*) AS row_count
FROM (SELECT table_name, unnest(map_entries(cells)) AS cell FROM record_cells)
GROUP BY ALL
