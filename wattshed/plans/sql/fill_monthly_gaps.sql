-- Each commune's ledger without holes between its first and last month.
WITH observed AS (
    SELECT *
    FROM ledger_by_sector
    QUALIFY row_number() OVER (PARTITION BY commune, month, sector ORDER BY region, billed_name) = 1
),
spine AS (
    SELECT commune, sector, arg_min(region, month) AS region,
        unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM observed
    GROUP BY commune, sector
),
donor_years AS (
    SELECT commune, min(year) AS donor_year
    FROM (SELECT commune, year(month) AS year FROM observed GROUP BY ALL HAVING count(DISTINCT month) = 12)
    GROUP BY ALL
),
dense AS (
    SELECT s.*, o.mwh, y.donor_year, d.mwh AS donor_mwh, p.weight,
        sum(o.mwh) OVER year AS observed_sum,
        sum(d.mwh) FILTER (o.mwh IS NOT NULL) OVER year AS donor_sum,
        sum(p.weight) FILTER (o.mwh IS NOT NULL) OVER year AS weight_sum,
        count(p.weight) OVER year = count(*) OVER year AS all_weighted
    FROM spine AS s
    LEFT JOIN observed AS o ON (o.commune, o.sector, o.month) = (s.commune, s.sector, s.month)
    LEFT JOIN donor_years AS y ON y.commune = s.commune
    LEFT JOIN observed AS d
        ON d.commune = s.commune AND d.sector = s.sector AND d.month = make_date(y.donor_year, month(s.month), 1)
    LEFT JOIN seasonal_profile AS p ON (p.region, p.sector, p.month) = (s.region, s.sector, s.month)
    WINDOW year AS (PARTITION BY s.commune, s.sector, year(s.month))
),
filled AS (
    SELECT commune, month, sector, region,
        CASE
            WHEN mwh IS NOT NULL THEN 'observed'
            WHEN donor_year IS NOT NULL AND observed_sum IS NULL THEN 'copied'
            WHEN donor_year IS NOT NULL AND donor_sum > 0 THEN 'scaled'
            WHEN donor_year IS NULL AND weight_sum > 0 AND all_weighted THEN 'profile'
            ELSE 'linear'
        END AS method,
        CASE method
            WHEN 'observed' THEN mwh
            WHEN 'copied' THEN donor_mwh
            WHEN 'scaled' THEN donor_mwh * observed_sum / donor_sum
            WHEN 'profile' THEN weight * observed_sum / weight_sum
        END AS value
    FROM dense
),
known AS (SELECT * FROM filled WHERE value IS NOT NULL)
SELECT f.commune, f.month, f.sector, f.region,
    coalesce(
        f.value,
        b.value + (a.value - b.value) * datediff('month', b.month, f.month) / datediff('month', b.month, a.month)
    ) AS mwh,
    f.method
FROM filled AS f
ASOF JOIN known AS b ON f.commune = b.commune AND f.sector = b.sector AND f.month >= b.month
ASOF JOIN known AS a ON f.commune = a.commune AND f.sector = a.sector AND f.month <= a.month
