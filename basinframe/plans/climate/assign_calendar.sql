-- Weekly and monthly dates by row position.
-- uses: climate_panel
SELECT cuenca, nodo, ano_mes, row_no,
       DATE '2015-01-04' + (7 * (row_no - 1))::INT AS week_date,
       date_trunc('month', week_date)::DATE AS week_month,
       (DATE '2015-01-01' + to_months((row_no - 1)::INT))::DATE AS month_date,
       year(month_date) * 100 + month(month_date) = ano_mes AS matches_period
FROM (
    SELECT *, row_number() OVER (PARTITION BY cuenca, nodo ORDER BY ano_mes) AS row_no
    FROM climate_panel
)
