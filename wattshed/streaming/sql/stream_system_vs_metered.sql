-- National gross demand against the meters per hour, once all deliveries are in.
SELECT ts, system_rows, readings, gross_mwh, metered_mwh, metered_mwh - gross_mwh AS gap_mwh
FROM (
    SELECT fecha_hora AS ts, count(*) AS system_rows, sum(demanda_neta_mwh + gen_erv_mwh) AS gross_mwh
    FROM system_demand
    GROUP BY ALL
)
JOIN (SELECT valid_time AS ts, count(*) AS readings, sum(demanda_mwh) AS metered_mwh FROM commune_demand GROUP BY ALL) USING (ts)
