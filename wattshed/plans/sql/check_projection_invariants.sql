-- Violations of the rules that the projected ledger should obey.
SELECT rule, count(*) AS row_count, count(*) FILTER (NOT holds) AS violations, bool_and(holds) AS passed
FROM (
    SELECT unnest(['sector_shares_add_up', 'energy_is_finite', 'energy_is_positive']) AS rule,
        unnest([round(share_r + share_c + share_p + share_i + share_t, 8) IN (0, 1), isfinite(total_mwh), total_mwh > 0])
            AS holds
    FROM project_commune_ledger
    UNION ALL
    SELECT 'zone_shares_add_up', round(sum(zone_share), 8) IN (0, 1) FROM project_commune_ledger GROUP BY month
    UNION ALL
    SELECT 'years_have_twelve_months', count(*) = 12 FROM project_commune_ledger GROUP BY commune, year(month)
)
GROUP BY rule
