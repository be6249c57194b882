-- The normal forms and aliases of each active school's name.
SELECT *, coalesce(array_to_string(list_sort(list_distinct(list_filter(
    [norm, core, regexp_replace(norm, '\besc\b', 'escuela', 'g'), regexp_replace(norm, '\bl\b', 'liceo', 'g')],
    lambda alias: len(alias) >= 4))), '|'), '') AS aliases
FROM (
    SELECT *, $name_core(norm) AS core
    FROM (SELECT rbd, $name_norm(nom_rbd) AS norm FROM school_registry WHERE estado_estab = 1)
)
