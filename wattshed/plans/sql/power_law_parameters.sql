-- Load parameters of every region code and commune, from yearly energy alone.
WITH energy AS (
    SELECT 'commune' AS level, commune AS zone, year(month)::INT AS year, sum(total_mwh) AS total,
        [0, sum(mwh_r), sum(mwh_c), sum(mwh_p), sum(mwh_i), sum(mwh_t)] AS removed
    FROM project_commune_ledger
    GROUP BY commune, year(month)
)
SELECT * FROM region_power_law_parameters
UNION ALL
SELECT * FROM $power_law(energy)
