-- Daily demand per commune, once all deliveries are in.
SELECT commune, ts::DATE AS day, count(*) AS readings, count(*) FILTER (mwh < 0) AS negative_readings, sum(mwh) AS demand_mwh
FROM keyed_readings
WHERE commune IS NOT NULL AND mwh IS NOT NULL
GROUP BY ALL
