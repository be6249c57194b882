-- Load parameters of every region code, from the observed or projected balance.
WITH energy AS (
    SELECT 'region' AS level, region_code AS zone, year, 1000 * total_gwh AS total,
        [1000 * gwh FOR gwh IN [0, gwh_r, gwh_c, gwh_p, gwh_i, gwh_t]] AS removed
    FROM project_balance
    WHERE year IN (2024, 2025)
)
SELECT * FROM $power_law(energy)
