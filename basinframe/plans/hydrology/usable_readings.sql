-- Dated readings with a possible level.
-- uses: typed_readings
SELECT *, date_trunc('month', fechaobservacion)::DATE AS month_start
FROM typed_readings
WHERE fechaobservacion IS NOT NULL AND valorobservado <= 5.0
