-- A subquery with one row per edge (a, b) of the geometry column of a table.
(
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no
        FROM (
            SELECT * EXCLUDE (geometry), unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS polygon_no
            FROM $1
        )
    )
)
