-- A month's fraction of its region's yearly energy.
SELECT *, coalesce(mwh / nullif(sum(mwh) OVER (PARTITION BY region, sector, year(month)), 0), 1 / 12) AS weight
FROM (SELECT region, month, sector, sum(mwh) AS mwh FROM ledger_by_sector GROUP BY ALL)
