-- Each commune's sector energy in 2024 and 2025, along one line per calendar month.
WITH lines AS (
    SELECT commune, sector, month(month) AS month_no, avg(mwh) AS mean_mwh, regr_avgx(mwh, year(month)) AS mean_year,
        if(count(mwh) > 1, regr_slope(mwh, year(month)), 0) AS slope
    FROM corrected_ledger
    GROUP BY ALL
),
projected AS (
    SELECT commune, make_date(target, month_no, 1) AS month, sector, greatest(0, mean_mwh + slope * (target - mean_year)) AS mwh
    FROM lines, (VALUES (2024), (2025)) AS targets(target)
)
SELECT *, if(sum(total_mwh) OVER month > 0, total_mwh / sum(total_mwh) OVER month, 0) AS zone_share, $sector_shares(mwh)
FROM (SELECT commune, month, $sector_sums(mwh) FROM projected GROUP BY ALL)
WINDOW month AS (PARTITION BY month)
