-- Every zone-hour that has all model inputs, unscaled.
WITH metered AS (
    SELECT 'region' AS level, region AS zone, ts, zone_share, share_i, share_r, share_c, share_p, share_t,
        0 AS is_commune, demand_mwh, mu, sigma
    FROM (SELECT *, year(ts) AS year FROM regional_hourly_demand)
    JOIN hourly_region_shares USING (region, ts)
    JOIN region_scaling_parameters USING (region, year)
    UNION ALL
    SELECT 'commune', commune, ts, zone_share, share_i, share_r, share_c, share_p, share_t, 1, demand_mwh, mu, sigma
    FROM (SELECT *, year(ts) AS year, date_trunc('month', ts)::DATE AS month FROM commune_load)
    JOIN commune_monthly_shares USING (commune, month)
    JOIN commune_scaling_parameters USING (commune, year)
)
SELECT c.*, zone_share, COLUMNS('^share_.$'), is_commune, COLUMNS('^temp_lag.$'),
    demand_mwh, mu, sigma, (demand_mwh - mu) / sigma AS target
FROM calendar_features AS c
JOIN metered USING (level, zone, ts)
JOIN temperature_lags USING (level, zone, ts)
WHERE temp_lag0 IS NOT NULL AND zone_share IS NOT NULL AND sigma != 0
