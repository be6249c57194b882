-- Everything but the temperatures that reconstructing a region's hour takes.
SELECT c.*, 0 AS is_commune, zone_share, COLUMNS('^share_.$'), p.* EXCLUDE (level, zone, year)
FROM calendar_features AS c
JOIN region_layer AS r ON c.level = 'region' AND r.region = c.zone
JOIN project_balance AS b ON b.region_code = r.region_code AND b.year = year(c.ts)
JOIN region_power_law_parameters AS p ON p.zone = r.region_code AND p.year = b.year
