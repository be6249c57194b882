-- Runs of absent hours, found by listing every hour of every year that a series has.
WITH present AS (
    SELECT 'nation' AS level, 'ALL' AS zone, fecha_hora AS ts FROM system_demand
    UNION
    SELECT 'commune', commune, ts FROM keyed_readings WHERE commune IS NOT NULL
),
calendar AS (
    SELECT level, zone, start, unnest(range(start, start + INTERVAL 1 YEAR, INTERVAL 1 HOUR)) AS ts
    FROM (SELECT DISTINCT level, zone, date_trunc('year', ts)::TIMESTAMP AS start FROM present)
),
absent AS (
    SELECT *, datediff('hour', start, ts) - row_number() OVER (PARTITION BY level, zone, start ORDER BY ts) AS run
    FROM calendar
    ANTI JOIN present USING (level, zone, ts)
)
SELECT level, zone, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS hours
FROM absent
GROUP BY level, zone, start, run
