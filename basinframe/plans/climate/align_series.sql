-- The four nodes side by side on the months that all have.
-- uses: climate_panel
SELECT cuenca, ano_mes,
       a.precipitacion_mm AS prec_alta, a.temp_max_c AS tmax_alta, a.temp_min_c AS tmin_alta,
       m.precipitacion_mm AS prec_media, m.temp_max_c AS tmax_media, m.temp_min_c AS tmin_media,
       b.precipitacion_mm AS prec_sabana, b.temp_max_c AS tmax_sabana, b.temp_min_c AS tmin_sabana,
       s.precipitacion_mm AS prec_sur, s.temp_max_c AS tmax_sur, s.temp_min_c AS tmin_sur
FROM climate_panel a
JOIN climate_panel m USING (cuenca, ano_mes)
JOIN climate_panel b USING (cuenca, ano_mes)
JOIN climate_panel s USING (cuenca, ano_mes)
WHERE a.nodo = 'Alta' AND m.nodo = 'Media' AND b.nodo = 'Sabana' AND s.nodo = 'Sur'
