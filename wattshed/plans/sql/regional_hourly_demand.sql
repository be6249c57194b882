-- Meter readings summed per region and hour.
SELECT region, ts, sum(mwh) AS demand_mwh, count(DISTINCT commune) AS communes
FROM keyed_readings
JOIN keyed_communes USING (commune)
WHERE mwh IS NOT NULL
GROUP BY ALL
