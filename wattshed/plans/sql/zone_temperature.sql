-- Hourly temperature of every region and commune, over its urban cells or else from the nearest cell.
WITH zones AS (
    SELECT 'region' AS level, region AS zone, min(urbano_id) AS first_area
    FROM region_layer LEFT JOIN urban_layer USING (region) GROUP BY ALL
    UNION ALL
    SELECT 'commune', $name_key(comuna), min(urbano_id)
    FROM commune_layer LEFT JOIN urban_layer USING (comuna) GROUP BY ALL
),
masks AS (
    SELECT DISTINCT level, zone, latitude, longitude
    FROM zones
    JOIN urban_cell_cover ON zone = if(level = 'region', region, commune)
),
masked AS (
    SELECT *
    FROM (
        SELECT level, zone, month, ts, avg(temp_c) AS temp_c
        FROM masks JOIN celsius_grid USING (latitude, longitude) GROUP BY ALL
    )
    QUALIFY count(temp_c) OVER (PARTITION BY level, zone, month) > 0
),
nearest AS (
    SELECT level, zone, latitude, longitude
    FROM zones
    LEFT JOIN degree_centroids AS u ON u.layer = 'urban' AND u.name = first_area::VARCHAR
    LEFT JOIN degree_centroids AS z ON z.layer = level AND z.name = zone
    JOIN grid_cells ON coalesce(u.lon, z.lon) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY level, zone
        ORDER BY (coalesce(u.lon, z.lon) - longitude) ** 2 + (coalesce(u.lat, z.lat) - latitude) ** 2, latitude, longitude
    ) = 1
)
SELECT level, zone, ts, temp_c, 'mask' AS method FROM masked
UNION ALL
SELECT level, zone, ts, temp_c, 'nearest'
FROM nearest
JOIN celsius_grid USING (latitude, longitude)
ANTI JOIN (SELECT DISTINCT level, zone, month FROM masked) USING (level, zone, month)
