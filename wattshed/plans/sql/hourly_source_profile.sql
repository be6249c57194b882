-- Rows, period, missing values and range of each hourly measure.
SELECT source, measure, count(*) AS row_count, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS hours,
    count(*) - count(value) AS missing_values, min(value) AS smallest, max(value) AS largest
FROM (
    SELECT 'commune_demand' AS source, 'demanda_mwh' AS measure, valid_time AS ts, demanda_mwh AS value FROM commune_demand
    UNION ALL
    SELECT 'system_demand', 'demanda_neta_mwh', fecha_hora, demanda_neta_mwh FROM system_demand
    UNION ALL
    SELECT 'system_demand', 'gen_erv_mwh', fecha_hora, gen_erv_mwh FROM system_demand
    UNION ALL
    SELECT 'weather_grid', 't2m', valid_time, if(isnan(t2m), NULL, t2m) FROM weather_grid
)
GROUP BY ALL
