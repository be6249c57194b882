-- What the weather archive holds for each month.
SELECT month, count(ts) > 0 AS present, count(DISTINCT ts) AS hours, (24 * day(last_day(month)))::INT AS expected_hours,
    count(DISTINCT (latitude, longitude)) FILTER (ts IS NOT NULL) AS cells,
    cells - count(DISTINCT (latitude, longitude)) FILTER (temp_c IS NOT NULL) AS empty_cells,
    count(ts) - count(temp_c) AS missing_values
FROM (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM celsius_grid)
LEFT JOIN celsius_grid USING (month)
GROUP BY month
