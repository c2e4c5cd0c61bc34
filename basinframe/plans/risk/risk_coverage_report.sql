-- Risk values per spelling of a study municipality and year.
WITH counts AS (
    SELECT municipio, a_o, count(*) FILTER (isfinite(irca)) AS n
    FROM water_risk
    WHERE a_o IS NOT NULL AND regexp_matches(
        translate(upper(municipio), 'ÁÉÍÓÚ', 'AEIOU'), 'BOGOTA|SOPO|TOCANCIPA|VILLAPINZON'
    )
    GROUP BY ALL
), cells AS (
    SELECT municipio, unnest((SELECT generate_series(min(a_o), max(a_o)) FROM counts)) AS a_o
    FROM (SELECT DISTINCT municipio FROM counts)
)
SELECT municipio, a_o, coalesce(n, 0) AS irca_values, n IS NULL AS year_missing
FROM cells LEFT JOIN counts USING (municipio, a_o)
