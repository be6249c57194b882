-- The national series, the meters and the balance side by side, per year.
SELECT year, net_mwh / 1e6 AS net_twh, gross_mwh / 1e6 AS gross_twh, total_mwh / 1e6 AS metered_twh, balance_twh,
    100 * (balance_twh - net_twh) / nullif(net_twh, 0) AS balance_vs_net_pct,
    100 * (balance_twh - gross_twh) / nullif(gross_twh, 0) AS balance_vs_gross_pct,
    metered_twh - gross_twh AS metered_minus_gross_twh, metered_twh - balance_twh AS metered_minus_balance_twh,
    s.status AS system_status, p.status AS panel_status,
    list_count([s.row_count, p.row_count, b.row_count])::INT AS sources,
    sources = 3 AND s.status = 'Complete' AND p.status = 'Complete' AS comparable
FROM system_year_completeness AS s
FULL JOIN panel_year_completeness AS p USING (year)
FULL JOIN (
    SELECT anio AS year, count(*) AS row_count, sum(valor) / 1000 AS balance_twh FROM energy_balance GROUP BY anio
) AS b USING (year)
