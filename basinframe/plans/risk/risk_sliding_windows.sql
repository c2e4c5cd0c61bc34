-- Twelve-year sequences of risk and chemistry with the next risk.
-- uses: yearly_risk, yearly_chemistry
SELECT municipiocodigo, a_o, list([risk, ph, cloro_residual]) OVER past AS features, risk AS label
FROM yearly_risk LEFT JOIN yearly_chemistry USING (a_o)
WINDOW past AS (PARTITION BY municipiocodigo ORDER BY a_o ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER past = 12
