-- The power law between the mean and the deviation of commune load.
WITH moments AS (
    SELECT avg(demand_mwh) AS mu, stddev_samp(demand_mwh) AS sigma
    FROM commune_load
    WHERE year(ts) BETWEEN 2018 AND 2021
    GROUP BY commune, year(ts)
    HAVING count(*) >= 2
),
logs AS (SELECT ln(mu) AS x, ln(sigma) AS y FROM moments WHERE mu > 0 AND sigma > 0)
SELECT (SELECT count(*) FROM moments) AS pairs, (SELECT corr(mu, sigma) FROM moments) AS correlation,
    count(*) AS fitted_pairs, exp(regr_intercept(y, x)) AS a, regr_slope(y, x) AS b, corr(x, y) ** 2 AS r2
FROM logs
