-- Every enriched variable scaled within its area.
-- uses: enriched_values
SELECT area[1] AS cuenca, fecha, variable_name,
       CASE WHEN high - low <= 1e-13 * abs(high) THEN 0 ELSE (valor - low) / (high - low) END
           AS valor
FROM (
    SELECT *, min(valor) OVER series AS low, max(valor) OVER series AS high
    FROM enriched_values
    WINDOW series AS (PARTITION BY area, variable_name)
)
