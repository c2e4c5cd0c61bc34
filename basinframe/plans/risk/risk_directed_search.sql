-- The study municipalities' rows by exact name.
SELECT municipio, a_o, CASE WHEN isfinite(irca) THEN irca END AS irca, nivel_de_riesgo
FROM water_risk
WHERE municipio IN ('Bogotá, D.C.', 'Sopó', 'Tocancipá', 'Villapinzón')
