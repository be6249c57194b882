-- Unbilled communes from the energy density of their donors, weighted by inverse distance.
SELECT n.commune, f.month, f.sector, c.region,
    d.area_km2 * sum(f.mwh / d.donor_area_km2 / (d.distance_m + 1)) / sum(1 / (d.distance_m + 1)) AS mwh,
    count(*)::INT AS donors
FROM nearest_donor_communes AS n
JOIN commune_distances AS d USING (commune, donor)
JOIN keyed_communes AS c USING (commune)
JOIN fill_monthly_gaps AS f ON f.commune = n.donor
GROUP BY n.commune, f.month, f.sector, c.region, d.area_km2
