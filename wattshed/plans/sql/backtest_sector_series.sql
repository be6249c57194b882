-- The communes' back-test summed to regions and the nation, hour by hour.
SELECT if(grouping(region) = 1, 'nation', 'region') AS level, coalesce(region, 'ALL') AS zone, ts,
    sum(actual_mwh) AS actual_mwh, sum(predicted_mwh) AS predicted_mwh, sum(COLUMNS('^mwh_.$'))
FROM backtest_sector_demand AS b
JOIN keyed_communes ON b.level = 'commune' AND b.zone = commune
GROUP BY GROUPING SETS ((region, ts), (ts))
