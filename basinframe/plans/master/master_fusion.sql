-- The study basin's fused variables.
-- uses: fused_values
SELECT fecha, variable_name, valor FROM fused_values WHERE area = []
