-- The centroid in degrees of every region, commune and urban area that has a shape.
WITH shapes AS (
    SELECT {'layer': 'region', 'name': region} AS shape, geometry FROM region_layer
    UNION ALL
    SELECT {'layer': 'commune', 'name': commune}, geometry FROM keyed_communes
    UNION ALL
    SELECT {'layer': 'urban', 'name': urbano_id::VARCHAR}, geometry FROM urban_layer
),
plane AS (SELECT *, a.lon AS x0, a.lat AS y0, b.lon AS x1, b.lat AS y1 FROM $edges(shapes))
SELECT shape.layer AS layer, shape.name AS name, x AS lon, y AS lat
FROM $centroids(plane)
