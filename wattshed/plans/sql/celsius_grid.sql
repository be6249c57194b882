-- The weather grid in Celsius, with every missing value as null.
SELECT latitude, longitude, valid_time AS ts, date_trunc('month', valid_time)::DATE AS month,
    if(isnan(t2m), NULL, t2m - 273.15) AS temp_c
FROM weather_grid
