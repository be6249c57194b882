-- Communes that are missing from whole years of the readings.
WITH presence AS (
    SELECT commune, list_sort(list(DISTINCT year(ts)::INT)) AS present FROM keyed_readings WHERE commune IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, [year FOR year IN observed IF NOT list_contains(present, year)] AS absent
    FROM presence, (SELECT list_sort(list(DISTINCT year(valid_time)::INT)) AS observed FROM commune_demand)
)
SELECT commune, present[1] AS first_year, present[-1] AS last_year,
    array_to_string(present, ', ') AS years_present, array_to_string(absent, ', ') AS years_absent,
    len(present)::INT AS present_count, len(absent)::INT AS absent_count
FROM compared
WHERE len(absent) > 0
