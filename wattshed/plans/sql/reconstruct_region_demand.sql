-- Hourly demand of each region in 2024 and 2025, in total and by sector.
WITH hours AS (SELECT * FROM circular_temperature_lags WHERE level = 'region'),
inputs AS (
    SELECT *
    FROM hours
    JOIN region_model_inputs USING (level, zone, ts)
    WHERE temp_lag0 + temp_lag1 + temp_lag2 + temp_lag3 + temp_lag4 + temp_lag5 + temp_lag6 + temp_lag7 IS NOT NULL
)
SELECT zone AS region, ts, total_mwh, mwh_r, mwh_c, mwh_p, mwh_i, mwh_t
FROM hours
LEFT JOIN $reconstructed(inputs) USING (zone, ts)
