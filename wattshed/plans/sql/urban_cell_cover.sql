-- Every urban area against every cell: an edge meets the square, or the square's centre is inside.
WITH relative AS (
    SELECT urbano_id, latitude, longitude, $name_key(comuna) AS commune, region, has_values,
        a.lon - longitude AS x0, a.lat - latitude AS y0, b.lon - longitude AS x1, b.lat - latitude AS y1
    FROM grid_cells, $edges(urban_layer)
)
SELECT urbano_id, latitude, longitude, commune, region, has_values
FROM relative
GROUP BY urbano_id, latitude, longitude, commune, region, has_values
HAVING bool_or(
        least(x0, x1) <= 0.05 AND greatest(x0, x1) >= -0.05 AND least(y0, y1) <= 0.05 AND greatest(y0, y1) >= -0.05
        AND abs(x0 * y1 - x1 * y0) <= 0.05 * (abs(x1 - x0) + abs(y1 - y0)))
    OR count(*) FILTER ((y0 > 0) != (y1 > 0) AND x0 - y0 * (x1 - x0) / (y1 - y0) > 0) % 2 = 1
