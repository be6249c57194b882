-- Metered against national gross demand over the hours that both sources have.
WITH national AS (
    SELECT fecha_hora AS ts, sum(demanda_neta_mwh + gen_erv_mwh) AS gross,
        count(*) OVER (PARTITION BY year(fecha_hora)) AS system_hours
    FROM system_demand
    GROUP BY fecha_hora
),
metered AS (
    SELECT ts, year(ts)::INT AS year, sum(mwh) AS mwh, count(*) FILTER (mwh < 0) AS negatives,
        count(DISTINCT commune) AS communes, count(*) OVER (PARTITION BY year(ts)) AS metered_hours
    FROM keyed_readings
    GROUP BY ts
)
SELECT year, system_hours, metered_hours, count(*) AS common_hours, count(*) / $year_hours(year) AS year_fraction,
    coalesce(sum(gross), 0) AS gross_mwh, coalesce(sum(mwh), 0) AS metered_mwh, sum(negatives)::BIGINT AS negative_rows,
    avg(communes) AS mean_communes, metered_mwh - gross_mwh AS gap_mwh, 100 * gap_mwh / nullif(gross_mwh, 0) AS gap_pct
FROM national
JOIN metered USING (ts)
GROUP BY year, system_hours, metered_hours
