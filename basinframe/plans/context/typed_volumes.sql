-- Reservoir reports with their day and finite volume.
SELECT codigoembalse,
       CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d:\d\d(\.\d{3})?)?')
            THEN TRY_CAST(fecha AS TIMESTAMP)::DATE END AS fecha,
       CASE WHEN isfinite(volumenutildiariomasa) THEN volumenutildiariomasa END AS volume
FROM reservoir_volumes
WHERE codigoembalse IS NOT NULL
