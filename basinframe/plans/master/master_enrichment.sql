-- The study basin's variables with the index and storage.
-- uses: enriched_values
SELECT fecha, variable_name, valor FROM enriched_values WHERE area = []
