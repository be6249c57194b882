-- Every commune with a shape against every other that is billed.
SELECT t.commune, t.area_km2, d.commune AS donor, d.area_km2 AS donor_area_km2,
    sqrt((t.x_m - d.x_m) ** 2 + (t.y_m - d.y_m) ** 2) AS distance_m,
    t.commune IN (SELECT commune FROM build_sector_ledger) AS billed
FROM commune_area_centroid AS t
JOIN commune_area_centroid AS d ON d.commune != t.commune
WHERE t.polygons > 0 AND d.polygons > 0 AND d.commune IN (SELECT commune FROM build_sector_ledger)
