-- Daily means of the repaired commune temperatures.
WITH hours AS (
    SELECT commune, ts::DATE AS day, temp_c
    FROM repair_commune_temperature
    WHERE ts BETWEEN '2018-01-01 00:00:00' AND '2023-01-01 23:59:59'
)
SELECT commune, day, count(temp_c) AS hours, avg(temp_c) AS mean_temp_c
FROM (
    SELECT commune, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM hours GROUP BY commune
)
LEFT JOIN hours USING (commune, day)
GROUP BY ALL
