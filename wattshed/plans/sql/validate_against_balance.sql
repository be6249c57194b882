-- Whether each sector's 2024 error is below 35 percent, and whether most are.
SELECT sector, regions, mape_pct, coalesce(mape_pct < 35, false) AS passes,
    (count(*) FILTER (mape_pct < 35) OVER ())::INT AS sectors_passing,
    20e0 * sectors_passing AS passing_pct, sectors_passing >= 3 AS majority
FROM balance_mape
WHERE year = 2024 AND sector != 'Total'
