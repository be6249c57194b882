-- Coverage of three subsets of the balance, and their size against national net demand.
WITH members AS (
    SELECT 'all' AS subset, * FROM energy_balance
    UNION ALL
    SELECT 'industry_transport', * FROM energy_balance WHERE lower($strip(sector)) IN ('industrial', 'transporte')
    UNION ALL
    SELECT 'main_grid', * FROM energy_balance WHERE region_code IN (SELECT region_code FROM region_layer WHERE interconectada)
)
SELECT subset, anio AS year, count(*) AS row_count, count(DISTINCT region_code) AS regions, count(DISTINCT sector) AS sectors,
    possible - count(DISTINCT (region_code, sector)) AS missing_pairs, 1000 * coalesce(sum(valor), 0) AS subset_mwh,
    net_mwh, subset_mwh - net_mwh AS gap_mwh, 100 * subset_mwh / nullif(net_mwh, 0) AS pct_of_net
FROM members
JOIN (SELECT subset, count(DISTINCT region_code) * count(DISTINCT sector) AS possible FROM members GROUP BY subset) USING (subset)
JOIN (SELECT year(fecha_hora) AS anio, coalesce(sum(demanda_neta_mwh), 0) AS net_mwh FROM system_demand GROUP BY ALL) USING (anio)
GROUP BY subset, anio, possible, net_mwh
