-- Cyclic time inputs and day flags of every zone and weather hour.
WITH zones AS (
    SELECT 'region' AS level, region AS zone, region_code FROM region_layer
    UNION ALL
    SELECT 'commune', commune, region_code FROM keyed_communes
),
hours AS (
    SELECT level, zone, ts, isodow(ts) > 5 AS weekend,
        EXISTS (
            SELECT 1 FROM public_holidays AS h
            WHERE h.fecha = ts::DATE AND (h.region_code IS NULL OR h.region_code = zones.region_code)
        ) AS holiday,
        2 * pi() * hour(ts) / 24 AS daily,
        2 * pi() * (isodow(ts) - 1) / 7 AS weekly,
        2 * pi() * dayofyear(ts) / dayofyear(make_date(year(ts), 12, 31)) AS yearly
    FROM zones, (SELECT DISTINCT valid_time AS ts FROM weather_grid)
)
SELECT level, zone, ts, sin(daily) AS hour_sin, cos(daily) AS hour_cos, sin(weekly) AS dow_sin, cos(weekly) AS dow_cos,
    sin(yearly) AS doy_sin, cos(yearly) AS doy_cos,
    (NOT holiday AND NOT weekend)::INT AS is_working_day, holiday::INT AS is_holiday, weekend::INT AS is_weekend
FROM hours
