-- The study municipalities' rows, whatever their padding.
-- uses: risk_fusion
SELECT municipio, regexp_replace(municipio, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS municipio_norm,
       a_o, irca, nivel_de_riesgo, ph, cloro_residual
FROM risk_fusion
WHERE municipio_norm IN ('Bogotá, D.C.', 'Sopó', 'Tocancipá', 'Villapinzón')
