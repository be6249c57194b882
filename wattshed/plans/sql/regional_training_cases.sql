-- The regions' model table under three choices of years, each scaled by its own training rows.
WITH cases(case_no, split, first, last) AS (
    VALUES (1, 'train', 2018, 2020), (1, 'val', 2021, 2021), (1, 'test', 2022, 2023),
        (2, 'train', 2020, 2020), (2, 'val', 2021, 2021), (2, 'test', 2022, 2022),
        (3, 'train', 2018, 2019), (3, 'val', 2020, 2020), (3, 'test', 2021, 2021)
),
examples AS (
    SELECT case_no, zone AS region, ts, split, f.* EXCLUDE (level, zone, ts, is_commune)
    FROM assemble_features AS f
    JOIN cases ON year(ts) BETWEEN first AND last
    WHERE level = 'region'
)
SELECT * REPLACE ($scaled_temperatures(temp_lag))
FROM examples
WINDOW scaler AS (PARTITION BY case_no)
QUALIFY bool_or(split = 'train') OVER scaler
