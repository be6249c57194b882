-- Each published year, reconstructed from the balances before it, against its own.
WITH history AS (
    SELECT region_code, year AS known,
        unnest(['R', 'C', 'P', 'I', 'T']) AS sector, unnest([gwh_r, gwh_c, gwh_p, gwh_i, gwh_t]) AS gwh
    FROM observed_balance
),
lines AS (
    SELECT region_code, year, sector,
        greatest(0, avg(gwh) + if(count(*) > 1, regr_slope(gwh, known), 0) * (year - avg(known))) AS gwh
    FROM history
    JOIN (SELECT DISTINCT year FROM observed_balance) ON known < year
    GROUP BY region_code, year, sector
),
forecast AS (
    SELECT *, if(sum(total_gwh) OVER year > 0, total_gwh / sum(total_gwh) OVER year, 0) AS zone_share, $sector_shares(gwh)
    FROM (SELECT region_code, year, $sector_sums(gwh) FROM lines GROUP BY ALL)
    WINDOW year AS (PARTITION BY year)
),
energy AS (
    SELECT forecast.*, 'region' AS level, region AS zone, 1000 * total_gwh AS total,
        [1000 * gwh FOR gwh IN [0, gwh_r, gwh_c, gwh_p, gwh_i, gwh_t]] AS removed
    FROM forecast
    JOIN region_layer USING (region_code)
),
inputs AS (
    SELECT * EXCLUDE (removed), 0 AS is_commune
    FROM (SELECT *, year(ts) AS year FROM temperature_lags WHERE temp_lag0 IS NOT NULL)
    JOIN calendar_features USING (level, zone, ts)
    JOIN energy USING (level, zone, year)
    JOIN $power_law(energy) USING (level, zone, year)
),
means AS (
    SELECT zone, year(ts)::INT AS year, count(*) AS hours, avg(COLUMNS('mwh')) FROM $reconstructed(inputs) GROUP BY ALL
),
compared AS (
    SELECT zone AS region, year, unnest(['R', 'C', 'P', 'I', 'T', 'Total']) AS sector, hours,
        unnest([f.gwh_r, f.gwh_c, f.gwh_p, f.gwh_i, f.gwh_t, f.total_gwh]) AS forecast_gwh,
        unnest([b.gwh_r, b.gwh_c, b.gwh_p, b.gwh_i, b.gwh_t, b.total_gwh]) AS reference_gwh,
        unnest([mwh_r, mwh_c, mwh_p, mwh_i, mwh_t, total_mwh]) AS model_mean_mwh
    FROM means
    JOIN energy AS f USING (zone, year)
    JOIN observed_balance AS b USING (region_code, year)
)
SELECT *, 1000 * reference_gwh / $year_hours(year) AS balance_mean_mwh,
    100 * abs(model_mean_mwh - balance_mean_mwh) / nullif(abs(balance_mean_mwh), 0) AS ape_pct
FROM compared
