-- Mean tap-water pH and chlorine per year.
SELECT year(TRY_CAST(fecha_de_toma_de_muestra AS TIMESTAMP)) AS a_o,
       avg(ph) FILTER (isfinite(ph)) AS ph,
       avg(cloro_residual) FILTER (isfinite(cloro_residual)) AS cloro_residual
FROM tap_samples
WHERE regexp_full_match(
    fecha_de_toma_de_muestra, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?'
)
GROUP BY ALL
