-- Commune temperatures, with every series that has a hole taken from the nearest land cell.
WITH centroids AS (
    SELECT commune,
        (y_m - 10000000) / (0.9996 * 6367449.145823415e0) AS north,
        (x_m - 500000) / (0.9996 * 6367449.145823415e0) AS east,
        north - 8.377321640579e-4 * sin(2 * north) * cosh(2 * east) - 5.9058701522e-8 * sin(4 * north) * cosh(4 * east)
            AS xi,
        east - 8.377321640579e-4 * cos(2 * north) * sinh(2 * east) - 5.9058701522e-8 * cos(4 * north) * sinh(4 * east)
            AS eta,
        asin(sin(xi) / cosh(eta)) AS chi,
        degrees(chi + 3.356551469e-3 * sin(2 * chi) + 6.571872711e-6 * sin(4 * chi) + 1.7646e-8 * sin(6 * chi)) AS y,
        degrees(atan2(sinh(eta), cos(xi))) - 69 AS x
    FROM commune_area_centroid
    WHERE polygons > 0 AND commune IN (SELECT commune FROM commune_urban_temperature WHERE temp_c IS NULL)
),
land AS (SELECT * FROM celsius_grid WHERE temp_c IS NOT NULL AND ts = (SELECT min(valid_time) FROM weather_grid)),
replacements AS (
    SELECT commune, latitude, longitude
    FROM centroids
    LEFT JOIN land ON true
    QUALIFY row_number() OVER (
        PARTITION BY commune ORDER BY (x - longitude) ** 2 + (y - latitude) ** 2, latitude, longitude) = 1
)
SELECT s.commune, s.ts, if(r.commune IS NULL, s.temp_c, g.temp_c) AS temp_c, r.commune IS NOT NULL AS repaired
FROM commune_urban_temperature AS s
LEFT JOIN replacements AS r ON r.commune = s.commune
LEFT JOIN celsius_grid AS g ON g.latitude = r.latitude AND g.longitude = r.longitude AND g.ts = s.ts
