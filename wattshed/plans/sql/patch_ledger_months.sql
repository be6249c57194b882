-- The completed ledger after upserting estimates for the second half of 2021.
WITH links AS (
    SELECT *
    FROM commune_distances
    WHERE donor IN (SELECT commune FROM fill_monthly_gaps WHERE month >= '2021-07-01')
        AND commune IN (
            SELECT commune FROM fill_monthly_gaps GROUP BY commune HAVING count(DISTINCT month) FILTER (year(month) = 2021) < 12)
    QUALIFY row_number() OVER (PARTITION BY commune ORDER BY distance_m, donor) <= 3
),
estimates AS (
    SELECT d.commune, f.month, f.sector, c.region,
        d.area_km2 * sum(f.mwh / d.donor_area_km2 / (d.distance_m + 1)) / sum(1 / (d.distance_m + 1)) AS mwh
    FROM links AS d
    JOIN keyed_communes AS c USING (commune)
    JOIN fill_monthly_gaps AS f ON f.commune = d.donor AND f.month BETWEEN '2021-07-01' AND '2021-12-01'
    GROUP BY d.commune, f.month, f.sector, c.region, d.area_km2
),
stored AS (
    SELECT commune, month, sector, region, mwh, 'billed' AS origin FROM fill_monthly_gaps
    UNION ALL
    SELECT commune, month, sector, region, mwh, 'imputed' FROM impute_unbilled_communes
)
SELECT commune, month, sector, coalesce(e.region, s.region) AS region, coalesce(e.mwh, s.mwh) AS mwh,
    CASE WHEN e.mwh IS NULL THEN origin WHEN origin IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM stored AS s
FULL JOIN estimates AS e USING (commune, month, sector)
