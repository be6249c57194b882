-- Daily sums and monthly means of the national series.
WITH series AS (
    SELECT fecha_hora::DATE AS day, demanda_neta_mwh AS net, demanda_neta_mwh + gen_erv_mwh AS gross, 1 AS present
    FROM system_demand
),
days AS (
    SELECT *
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM series)
    LEFT JOIN series USING (day)
)
SELECT 'day' AS grain, day AS period_start, count(present) AS row_count, sum(net) AS net_mwh, sum(gross) AS gross_mwh
FROM days
GROUP BY ALL
UNION ALL
SELECT 'month', date_trunc('month', day)::DATE, count(present), avg(net), avg(gross)
FROM days
GROUP BY ALL
