-- Metered and predicted 2021 energy against the balance.
WITH regions AS (
    SELECT region, max(total_gwh) / 1000 AS balance_twh, sum(actual_mwh) / 1e6 AS metered_twh,
        sum(predicted_mwh) / 1e6 AS predicted_twh
    FROM backtest_hours AS h
    JOIN keyed_communes AS c ON h.level = 'commune' AND h.zone = c.commune
    LEFT JOIN observed_balance AS b ON b.region_code = c.region_code AND b.year = 2021
    GROUP BY region
)
SELECT *, 100 * abs(metered_twh - balance_twh) / nullif(balance_twh, 0) AS metered_error_pct,
    100 * abs(predicted_twh - balance_twh) / nullif(balance_twh, 0) AS model_error_pct
FROM (SELECT * FROM regions UNION ALL SELECT 'ALL', sum(balance_twh), sum(metered_twh), sum(predicted_twh) FROM regions)
