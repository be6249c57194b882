-- Completeness and energy of the meter readings per year.
SELECT year, count(*) AS row_count, count(DISTINCT ts) AS hours, count(DISTINCT commune) AS communes,
    count(*) FILTER (mwh < 0) AS negative_rows, count(*) - count(mwh) AS null_rows,
    min(ts) AS first_ts, max(ts) AS last_ts, $year_hours(year) - hours AS absent_hours,
    CASE
        WHEN first_ts > make_date(year, 1, 1) OR last_ts < make_timestamp(year, 12, 31, 23, 0, 0) THEN 'Partial'
        WHEN absent_hours > 0 THEN 'Incomplete'
        ELSE 'Complete'
    END AS status,
    sum(mwh) AS total_mwh
FROM (SELECT *, year(ts)::INT AS year FROM keyed_readings)
GROUP BY year
