-- Hourly back-test error of each zone.
SELECT level, zone, count(*) AS hours, avg(abs(predicted_mwh - actual_mwh)) AS mae,
    sqrt(avg((predicted_mwh - actual_mwh) ** 2)) AS rmse, avg(predicted_mwh - actual_mwh) AS bias,
    rmse / nullif(max(mu), 0) AS nrmse
FROM backtest_hours
GROUP BY level, zone
