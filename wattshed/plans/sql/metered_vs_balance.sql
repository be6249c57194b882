-- Metered regional energy against the balance.
SELECT zone, year, metered_twh, balance_twh, 100 * (metered_twh - balance_twh) / nullif(balance_twh, 0) AS error_pct
FROM (
    SELECT coalesce(region_code, region) AS zone, year(ts)::INT AS year, sum(demand_mwh) / 1e6 AS metered_twh
    FROM regional_hourly_demand
    JOIN region_layer USING (region)
    GROUP BY ALL
)
FULL JOIN (SELECT region_code AS zone, year, total_gwh / 1000 AS balance_twh FROM observed_balance) USING (zone, year)
