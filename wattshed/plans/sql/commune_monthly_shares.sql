-- Monthly sector shares of each commune, and its share of metered national demand.
SELECT commune, month, total_mwh, national_mwh, total_mwh / national_mwh AS zone_share, $sector_shares(mwh)
FROM (SELECT commune, month, $sector_sums(mwh) FROM ledger_by_sector GROUP BY ALL)
JOIN (
    SELECT date_trunc('month', valid_time)::DATE AS month, sum(demanda_mwh) AS national_mwh FROM commune_demand GROUP BY ALL
) USING (month)
WHERE national_mwh != 0
