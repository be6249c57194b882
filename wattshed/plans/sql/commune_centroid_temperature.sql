-- The 2024 and 2025 series of the cell nearest each commune's centroid.
WITH nearest AS (
    SELECT name AS commune, latitude, longitude
    FROM degree_centroids
    JOIN grid_cells ON layer = 'commune'
    QUALIFY row_number() OVER (
        PARTITION BY name ORDER BY (lon - longitude) ** 2 + (lat - latitude) ** 2, latitude, longitude) = 1
)
SELECT commune, ts, latitude, longitude, temp_c
FROM nearest
JOIN celsius_grid USING (latitude, longitude)
WHERE year(ts) IN (2024, 2025)
