-- A subquery with the area and centroid of each shape, from edges (shape, polygon_no, ring_no, x0, y0, x1, y1).
(
    SELECT shape, sum(area * side) AS area,
        sum(x * side) / sum(area * side) AS x, sum(y * side) / sum(area * side) AS y
    FROM (
        SELECT shape,
            sum((y1 - y0) * (x0 + x1)) / 2 AS area,
            sum((y1 - y0) * (x0 * x0 + x0 * x1 + x1 * x1)) / 6 AS x,
            sum((x0 - x1) * (y0 * y0 + y0 * y1 + y1 * y1)) / 6 AS y,
            sign(area) * if(ring_no = 1, 1, -1) AS side
        FROM $1
        GROUP BY shape, polygon_no, ring_no
    )
    GROUP BY shape
)
