-- The nearest billed commune of similar area, else the nearest.
SELECT commune, donor, donor_area_km2 BETWEEN 0.7 * area_km2 AND 1.3 * area_km2 AS similar_area,
    distance_m, donor_area_km2 / area_km2 AS area_ratio
FROM commune_distances
WHERE NOT billed
QUALIFY row_number() OVER (PARTITION BY commune ORDER BY similar_area DESC, distance_m, donor) = 1
