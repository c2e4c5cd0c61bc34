-- Correlations between the risk indices and the yearly chemistry over all municipal rows.
-- uses: municipal_rows, yearly_chemistry
WITH cells AS (
    SELECT id, name, CASE WHEN isfinite(x) THEN x END AS x
    FROM (
        SELECT row_number() OVER () AS id, *
        FROM municipal_rows LEFT JOIN yearly_chemistry USING (a_o)
    )
    UNPIVOT INCLUDE NULLS (x FOR name IN (irca, ircaurbano, ircarural, ph, cloro_residual))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
                 AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1 THEN corr(a.x, b.x) END AS r
FROM cells a JOIN cells b USING (id)
WHERE a.name <= b.name
GROUP BY ALL
