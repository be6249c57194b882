-- Which sources know each commune.
SELECT commune, region, region IS NOT NULL AS in_layer, coalesce(len(geometry) > 0, false) AS has_geometry,
    coalesce(commune IN (SELECT $name_key(comuna) FROM urban_layer AS u WHERE len(u.geometry) > 0), false) AS has_urban_area,
    coalesce(metered, false) AS metered, commune IN (SELECT commune FROM build_sector_ledger) AS billed
FROM keyed_communes
FULL JOIN (SELECT DISTINCT commune, true AS metered FROM keyed_readings WHERE commune IS NOT NULL) USING (commune)
