-- Area and centroids of each commune. The constants are Krüger's series for WGS84 in UTM.
WITH edges AS (SELECT * FROM $edges(keyed_communes)),
projected AS (
    SELECT point,
        sinh(atanh(sin(radians(point.lat))) - 0.0818191908426215 * atanh(0.0818191908426215 * sin(radians(point.lat))))
            AS tangent,
        atan2(tangent, cos(radians(point.lon + 69))) AS xi,
        atanh(sin(radians(point.lon + 69)) / sqrt(1 + tangent * tangent)) AS eta,
        500000 + 0.9996 * 6367449.145823415e0 * (eta
            + 8.377318206244698e-4 * cos(2 * xi) * sinh(2 * eta) + 7.608527773572307e-7 * cos(4 * xi) * sinh(4 * eta)
            + 1.197645503329453e-9 * cos(6 * xi) * sinh(6 * eta) + 2.429170607201359e-12 * cos(8 * xi) * sinh(8 * eta)
        ) AS x,
        10000000 + 0.9996 * 6367449.145823415e0 * (xi
            + 8.377318206244698e-4 * sin(2 * xi) * cosh(2 * eta) + 7.608527773572307e-7 * sin(4 * xi) * cosh(4 * eta)
            + 1.197645503329453e-9 * sin(6 * xi) * cosh(6 * eta) + 2.429170607201359e-12 * sin(8 * xi) * cosh(8 * eta)
        ) AS y
    FROM (SELECT DISTINCT a AS point FROM edges)
),
in_metres AS (
    SELECT commune AS shape, polygon_no, ring_no, p.x AS x0, p.y AS y0, q.x AS x1, q.y AS y1
    FROM edges
    JOIN projected AS p ON p.point = a
    JOIN projected AS q ON q.point = b
)
SELECT commune, len(geometry)::INT AS polygons, (len(flatten(geometry)) - len(geometry))::INT AS holes,
    coalesce(m.area / 1e6, 0) AS area_km2, m.x AS x_m, m.y AS y_m, d.lon, d.lat
FROM keyed_communes
LEFT JOIN $centroids(in_metres) AS m ON m.shape = commune
LEFT JOIN degree_centroids AS d ON d.layer = 'commune' AND d.name = commune
