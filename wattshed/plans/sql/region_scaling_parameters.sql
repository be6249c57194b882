-- Yearly mean and deviation of each region's load, overall and without each sector.
SELECT region, year, region_code, mu, sigma, $shrunk_moments(b)
FROM (
    SELECT region, year(ts)::INT AS year, avg(demand_mwh) AS mu, stddev_samp(demand_mwh) AS sigma
    FROM regional_hourly_demand
    GROUP BY ALL
)
JOIN region_layer USING (region)
JOIN observed_balance AS b USING (region_code, year)
