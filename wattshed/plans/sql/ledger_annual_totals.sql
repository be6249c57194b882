-- Billed GWh per year and sector at each level.
SELECT level, zone, year(month)::INT AS year, count(*) AS ledger_rows, sum(total_mwh) / 1000 AS total_gwh,
    sum(mwh_r) / 1000 AS gwh_r, sum(mwh_c) / 1000 AS gwh_c, sum(mwh_p) / 1000 AS gwh_p,
    sum(mwh_i) / 1000 AS gwh_i, sum(mwh_t) / 1000 AS gwh_t
FROM (
    SELECT *, unnest(['commune', 'region', 'nation']) AS level, unnest([commune, region, 'ALL']) AS zone
    FROM build_sector_ledger
)
GROUP BY ALL
