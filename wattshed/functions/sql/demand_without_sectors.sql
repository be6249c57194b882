-- A subquery with the demand of each row of a table of inputs and parameters, as a list:
-- first with all sectors, then without R, C, P, I and T.
(
    SELECT level, zone, ts, list(demand ORDER BY removed) AS demands
    FROM (
        SELECT level, zone, ts, removed,
            [mu, mu_without_r, mu_without_c, mu_without_p, mu_without_i, mu_without_t][removed + 1]
            + [sigma, sigma_without_r, sigma_without_c, sigma_without_p, sigma_without_i, sigma_without_t][removed + 1]
            * $network(shares) AS demand
        FROM (
            SELECT *,
                list_transform([share_r, share_c, share_p, share_i, share_t], lambda s, n: if(n = removed, 0, s)) AS shares
            FROM $1, range(6) AS scenarios(removed)
        ), shape_model
    )
    GROUP BY ALL
)
