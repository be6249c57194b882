-- Back-test error of communes, and of their hourly sums per region and nationally.
WITH series AS (
    SELECT level, zone, ts, sum(actual_mwh) AS actual, sum(predicted_mwh) AS predicted
    FROM (
        SELECT unnest(['commune', 'region', 'nation']) AS level, unnest([commune, region, 'ALL']) AS zone,
            ts, actual_mwh, predicted_mwh
        FROM backtest_hours AS h
        JOIN keyed_communes ON h.level = 'commune' AND h.zone = commune
    )
    GROUP BY ALL
)
SELECT level, zone, count(*) AS hours, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ** 2)) AS rmse,
    100 * rmse / nullif(avg(actual), 0) AS nrmse_pct, sum(actual) / 1e6 AS actual_twh, sum(predicted) / 1e6 AS predicted_twh
FROM series
GROUP BY level, zone
