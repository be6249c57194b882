-- Hourly load of each metered commune.
SELECT commune, ts, sum(mwh) AS demand_mwh
FROM keyed_readings
WHERE commune IS NOT NULL AND mwh IS NOT NULL
GROUP BY ALL
