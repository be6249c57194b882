-- Every commune's shares for 2021 and 2025, borrowed and projected where need be.
WITH history AS (
    SELECT commune AS source, month, sector, mwh,
        coalesce(sum(mwh) OVER (PARTITION BY commune, month) / nullif(sum(mwh) OVER (PARTITION BY month), 0), 0) AS zone_share
    FROM fill_monthly_gaps
),
requests AS (
    SELECT commune, coalesce(donor, commune) AS source, unnest([2021, 2025]) AS target
    FROM keyed_communes
    LEFT JOIN similar_area_donor USING (commune)
),
offered AS (
    SELECT *, NOT bool_or(year(month) = target) OVER (PARTITION BY commune, target) AS projected
    FROM requests
    JOIN history USING (source)
),
answers AS (
    SELECT commune, month, source, projected, zone_share, sector, mwh FROM offered WHERE year(month) = target
    UNION ALL
    SELECT commune, make_date(target, month(month), 1), source, true,
        least(1, greatest(0,
            avg(zone_share) + if(count(*) > 1, regr_slope(zone_share, year(month)), 0) * (target - avg(year(month))))),
        sector,
        greatest(0, avg(mwh) + if(count(*) > 1, regr_slope(mwh, year(month)), 0) * (target - avg(year(month))))
    FROM offered
    WHERE projected
    GROUP BY commune, target, month(month), source, sector
)
SELECT commune, month, source, source != commune AS borrowed, projected, zone_share, $sector_shares(mwh)
FROM (SELECT commune, month, source, projected, max(zone_share) AS zone_share, $sector_sums(mwh) FROM answers GROUP BY ALL)
