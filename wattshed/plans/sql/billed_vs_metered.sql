-- Billed against metered energy per commune and year.
SELECT commune, year, billed_mwh, metered_mwh, billed_mwh - metered_mwh AS gap_mwh,
    100 * abs(gap_mwh) / nullif(metered_mwh, 0) AS gap_pct
FROM (SELECT commune, year(month)::INT AS year, sum(total_mwh) AS billed_mwh FROM build_sector_ledger GROUP BY ALL)
FULL JOIN (SELECT commune, year(ts)::INT AS year, sum(demand_mwh) AS metered_mwh FROM commune_load GROUP BY ALL)
    USING (commune, year)
