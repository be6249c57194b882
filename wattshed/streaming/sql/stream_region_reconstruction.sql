-- Regional demand from true clock-hour lags, once all weather is in.
WITH temperatures AS (
    SELECT region, ts, avg(temp_c) AS temp_c
    FROM (SELECT DISTINCT region, latitude, longitude FROM urban_cell_cover)
    JOIN celsius_grid USING (latitude, longitude)
    WHERE temp_c IS NOT NULL
    GROUP BY ALL
),
recent AS (
    SELECT 'region' AS level, region AS zone, ts,
        list(temp_c) OVER (PARTITION BY region ORDER BY ts RANGE INTERVAL 7 HOURS PRECEDING) AS t
    FROM temperatures
),
inputs AS (
    SELECT * EXCLUDE (t), t[8] AS temp_lag0, t[7] AS temp_lag1, t[6] AS temp_lag2, t[5] AS temp_lag3,
        t[4] AS temp_lag4, t[3] AS temp_lag5, t[2] AS temp_lag6, t[1] AS temp_lag7
    FROM recent
    JOIN region_model_inputs USING (level, zone, ts)
    WHERE len(t) = 8
)
SELECT zone AS region, * EXCLUDE (zone) FROM $reconstructed(inputs)
