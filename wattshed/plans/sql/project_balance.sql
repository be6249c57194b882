-- The balance with 2024 and 2025 projected where they are absent.
WITH history AS (
    SELECT region_code, year, unnest(['R', 'C', 'P', 'I', 'T']) AS sector, unnest([gwh_r, gwh_c, gwh_p, gwh_i, gwh_t]) AS gwh
    FROM observed_balance
),
extended AS (
    SELECT region_code, year, false AS projected, sector, gwh FROM history
    UNION ALL
    SELECT region_code, target, true, sector,
        greatest(0, avg(gwh) + if(count(*) > 1, regr_slope(gwh, year), 0) * (target - avg(year)))
    FROM history, (VALUES (2024), (2025)) AS targets(target)
    GROUP BY region_code, target, sector
    HAVING NOT bool_or(year = target)
)
SELECT *, if(sum(total_gwh) OVER year > 0, total_gwh / sum(total_gwh) OVER year, 0) AS zone_share, $sector_shares(gwh)
FROM (SELECT region_code, year, projected, $sector_sums(gwh) FROM extended GROUP BY ALL)
WINDOW year AS (PARTITION BY year)
