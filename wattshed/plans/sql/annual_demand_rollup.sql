-- Metered GWh per year at each level.
SELECT CASE grouping(commune, region) WHEN 1 THEN 'commune' WHEN 2 THEN 'region' ELSE 'nation' END AS level,
    coalesce(commune, region, 'ALL') AS zone, year,
    sum(mwh) / 1000 AS total_gwh, count(DISTINCT member) AS communes, count(DISTINCT ts) AS hours
FROM (
    SELECT commune, commune AS member, region, year(ts)::INT AS year, ts, mwh
    FROM keyed_readings
    JOIN keyed_communes USING (commune)
    WHERE mwh IS NOT NULL
)
GROUP BY GROUPING SETS ((year, commune), (year, region), (year))
