-- Each region's back-tested energy by sector against the balance.
SELECT region, year, sector, sum(mwh) / 1000 AS model_gwh, reference_gwh,
    100 * abs(model_gwh - reference_gwh) / nullif(abs(reference_gwh), 0) AS ape_pct, count(*) AS hours
FROM (
    SELECT region, year, unnest(['R', 'C', 'P', 'I', 'T', 'Total']) AS sector,
        unnest([mwh_r, mwh_c, mwh_p, mwh_i, mwh_t, predicted_mwh]) AS mwh,
        unnest([gwh_r, gwh_c, gwh_p, gwh_i, gwh_t, total_gwh]) AS reference_gwh
    FROM backtest_sector_demand
    JOIN region_layer ON level = 'region' AND zone = region
    JOIN observed_balance USING (region_code)
    WHERE year = 2021
)
GROUP BY region, year, sector, reference_gwh
