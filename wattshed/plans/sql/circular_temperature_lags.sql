-- The 2024 and 2025 temperatures with lags that wrap around each series.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY level, zone ORDER BY ts) - 1 AS j, count(*) OVER (PARTITION BY level, zone) AS n
    FROM (
        SELECT 'region' AS level, region AS zone, ts, temp_c FROM region_temperature WHERE year(ts) IN (2024, 2025)
        UNION ALL
        SELECT 'commune', commune, ts, temp_c FROM commune_centroid_temperature
    )
),
gathered AS (
    SELECT level, zone, wanted.ts, list(temp_c ORDER BY k) AS lags
    FROM (SELECT level, zone, ts, k, (j - k + 7 * n) % n AS j FROM numbered, range(8) AS lags(k)) AS wanted
    JOIN numbered USING (level, zone, j)
    GROUP BY ALL
)
SELECT level, zone, ts, lags[1] AS temp_lag0, lags[2] AS temp_lag1, lags[3] AS temp_lag2, lags[4] AS temp_lag3,
    lags[5] AS temp_lag4, lags[6] AS temp_lag5, lags[7] AS temp_lag6, lags[8] AS temp_lag7
FROM gathered
