-- The cells of the weather grid.
SELECT latitude, longitude, count(temp_c) > 0 AS has_values FROM celsius_grid GROUP BY ALL
