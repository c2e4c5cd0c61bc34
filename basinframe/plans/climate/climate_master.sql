-- Scaled rain and its lag with a column per node.
-- uses: climate_features
SELECT cuenca, ano_mes,
       sum(CASE nodo WHEN 'Alta' THEN precipitacion_mm ELSE 0 END) AS precipitacion_mm_alta,
       sum(CASE nodo WHEN 'Media' THEN precipitacion_mm ELSE 0 END) AS precipitacion_mm_media,
       sum(CASE nodo WHEN 'Sabana' THEN precipitacion_mm ELSE 0 END) AS precipitacion_mm_sabana,
       sum(CASE nodo WHEN 'Sur' THEN precipitacion_mm ELSE 0 END) AS precipitacion_mm_sur,
       sum(CASE nodo WHEN 'Alta' THEN prec_lag1 ELSE 0 END) AS prec_lag1_alta,
       sum(CASE nodo WHEN 'Media' THEN prec_lag1 ELSE 0 END) AS prec_lag1_media,
       sum(CASE nodo WHEN 'Sabana' THEN prec_lag1 ELSE 0 END) AS prec_lag1_sabana,
       sum(CASE nodo WHEN 'Sur' THEN prec_lag1 ELSE 0 END) AS prec_lag1_sur
FROM climate_features
GROUP BY cuenca, ano_mes
