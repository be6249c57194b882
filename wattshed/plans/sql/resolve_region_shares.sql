-- Every region's shares from 2017 to 2025, published or along its trend.
WITH offered AS (
    SELECT region, region_code, year, target, zone_share,
        unnest(['R', 'C', 'P', 'I', 'T']) AS sector, unnest([gwh_r, gwh_c, gwh_p, gwh_i, gwh_t]) AS gwh
    FROM observed_balance
    JOIN region_layer USING (region_code), range(2017, 2026) AS targets(target)
),
answers AS (
    SELECT region, target::INT AS asked, region_code, NOT bool_or(year = target) AS projected, sector,
        coalesce(max(zone_share) FILTER (year = target), least(1, greatest(0,
            avg(zone_share) + if(count(*) > 1, regr_slope(zone_share, year), 0) * (target - avg(year))))) AS share,
        coalesce(max(gwh) FILTER (year = target), greatest(0,
            avg(gwh) + if(count(*) > 1, regr_slope(gwh, year), 0) * (target - avg(year)))) AS gwh
    FROM offered
    GROUP BY region, target, region_code, sector
)
SELECT region, asked AS year, region_code, projected, zone_share, $sector_shares(gwh)
FROM (SELECT region, asked, region_code, projected, max(share) AS zone_share, $sector_sums(gwh) FROM answers GROUP BY ALL)
