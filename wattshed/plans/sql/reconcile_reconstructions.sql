-- The communes' reconstruction, summed to regions, against the regional one and the balance.
WITH summed AS (
    SELECT region, ts, year(ts)::INT AS year, sum(COLUMNS('mwh')), list(commune) AS members
    FROM reconstruct_commune_demand
    WHERE total_mwh IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT region, year, members, unnest(['R', 'C', 'P', 'I', 'T', 'Total']) AS sector,
        unnest([c.mwh_r, c.mwh_c, c.mwh_p, c.mwh_i, c.mwh_t, c.total_mwh]) AS ours,
        unnest([r.mwh_r, r.mwh_c, r.mwh_p, r.mwh_i, r.mwh_t, r.total_mwh]) AS theirs,
        unnest([gwh_r, gwh_c, gwh_p, gwh_i, gwh_t, total_gwh]) AS reference_gwh
    FROM summed AS c
    JOIN region_layer USING (region)
    LEFT JOIN reconstruct_region_demand AS r USING (region, ts)
    LEFT JOIN project_balance USING (region_code, year)
)
SELECT region, year, sector, len(list_distinct(flatten(list(members)))) AS communes, sum(ours) / 1000 AS commune_gwh,
    reference_gwh, 100 * abs(commune_gwh - reference_gwh) / nullif(abs(reference_gwh), 0) AS ape_pct,
    count(theirs) AS common_hours, avg(ours - theirs) AS bias, avg(abs(ours - theirs)) AS mae
FROM paired
GROUP BY region, year, sector, reference_gwh
