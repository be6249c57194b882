-- Each zone's temperatures with the seven rows before.
SELECT level, zone, ts, temp_c AS temp_lag0,
    lag(temp_c, 1) OVER series AS temp_lag1, lag(temp_c, 2) OVER series AS temp_lag2,
    lag(temp_c, 3) OVER series AS temp_lag3, lag(temp_c, 4) OVER series AS temp_lag4,
    lag(temp_c, 5) OVER series AS temp_lag5, lag(temp_c, 6) OVER series AS temp_lag6,
    lag(temp_c, 7) OVER series AS temp_lag7
FROM (
    SELECT 'region' AS level, region AS zone, ts, temp_c FROM region_temperature
    UNION ALL
    SELECT 'commune', commune, ts, temp_c FROM repair_commune_temperature
)
WINDOW series AS (PARTITION BY level, zone ORDER BY ts)
QUALIFY temp_lag1 + temp_lag2 + temp_lag3 + temp_lag4 + temp_lag5 + temp_lag6 + temp_lag7 IS NOT NULL
