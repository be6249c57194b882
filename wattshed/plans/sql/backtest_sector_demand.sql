-- Predicted against metered demand in 2021, split by sector.
WITH parameters AS (
    SELECT 'region' AS level, region AS zone, * EXCLUDE (region, region_code, mu, sigma) FROM region_scaling_parameters
    UNION ALL
    SELECT 'commune', commune, * EXCLUDE (commune, hours, mu, sigma) FROM commune_scaling_parameters
),
inputs AS (SELECT * FROM assemble_features JOIN parameters USING (level, zone) WHERE year(ts) = 2021 AND year = 2021)
SELECT level, zone, ts, demand_mwh AS actual_mwh, demands[1] AS predicted_mwh,
    greatest(0, demands[1] - demands[2]) AS mwh_r, greatest(0, demands[1] - demands[3]) AS mwh_c,
    greatest(0, demands[1] - demands[4]) AS mwh_p, greatest(0, demands[1] - demands[5]) AS mwh_i,
    greatest(0, demands[1] - demands[6]) AS mwh_t
FROM inputs
JOIN $demand_without_sectors(inputs) USING (level, zone, ts)
