-- The school registry's rows by ownership code and by state.
SELECT column_name, code, count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM school_registry) AS pct
FROM (
    SELECT unnest(['cod_depe2', 'estado_estab']) AS column_name, unnest([cod_depe2, estado_estab]) AS code
    FROM school_registry
)
GROUP BY column_name, code
