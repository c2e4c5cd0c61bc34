-- The risk table with the year's tap-water chemistry.
-- uses: yearly_chemistry
SELECT departamento, municipiocodigo, municipio, a_o,
       CASE WHEN isfinite(irca) THEN irca END AS irca, nivel_de_riesgo,
       CASE WHEN isfinite(ircaurbano) THEN ircaurbano END AS ircaurbano,
       CASE WHEN isfinite(ircarural) THEN ircarural END AS ircarural, ph, cloro_residual
FROM water_risk LEFT JOIN yearly_chemistry USING (a_o)
