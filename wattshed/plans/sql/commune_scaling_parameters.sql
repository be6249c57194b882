-- Yearly mean and deviation of each commune's load, overall and without each sector.
SELECT commune, year, hours, mu, sigma, $shrunk_moments(b)
FROM (
    SELECT commune, year(ts)::INT AS year, count(*) AS hours, avg(demand_mwh) AS mu,
        coalesce(nullif(stddev_samp(demand_mwh), 0), 1e-6) AS sigma
    FROM commune_load
    GROUP BY ALL
)
LEFT JOIN (
    SELECT commune, year, $sector_shares(mwh)
    FROM (SELECT commune, year(month) AS year, $sector_sums(mwh) FROM ledger_by_sector GROUP BY ALL)
) AS b USING (commune, year)
