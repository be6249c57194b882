-- Completeness and energy of the national series per year.
SELECT year, count(*) AS row_count, count(DISTINCT fecha_hora) AS hours,
    count(*) - count(demanda_neta_mwh + gen_erv_mwh) AS null_rows,
    min(fecha_hora) AS first_ts, max(fecha_hora) AS last_ts, $year_hours(year) - hours AS absent_hours,
    CASE
        WHEN first_ts > make_date(year, 1, 1) OR last_ts < make_timestamp(year, 12, 31, 23, 0, 0) THEN 'Partial'
        WHEN absent_hours > 0 OR row_count > hours THEN 'Incomplete'
        ELSE 'Complete'
    END AS status,
    sum(demanda_neta_mwh) AS net_mwh, sum(gen_erv_mwh) AS renewable_mwh, sum(demanda_neta_mwh + gen_erv_mwh) AS gross_mwh,
    100 * (gross_mwh - net_mwh) / nullif(net_mwh, 0) AS gap_pct
FROM (SELECT *, year(fecha_hora)::INT AS year FROM system_demand)
GROUP BY year
