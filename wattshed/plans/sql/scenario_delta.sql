-- How predicted commune demand changes when one sector's share is raised to 1.
WITH scenarios AS (
    SELECT *, list_transform(own_shares, lambda share, n: if(n = sector_no, 1, share)) AS shares
    FROM backtest_hours, range(1, 6) AS sectors(sector_no)
    WHERE level = 'commune'
),
changed AS (
    SELECT zone AS commune, ts, predicted_mwh,
        list(predicted_mwh - greatest(0, mu + sigma * $network(shares)) ORDER BY sector_no) AS d
    FROM scenarios, shape_model
    GROUP BY zone, ts, predicted_mwh
)
SELECT commune, ts, predicted_mwh, d[1] AS delta_r, d[2] AS delta_c, d[3] AS delta_p, d[4] AS delta_i, d[5] AS delta_t
FROM changed
