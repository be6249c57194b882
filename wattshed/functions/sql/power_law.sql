-- A subquery with the load parameters of a table of yearly MWh: a total, and a list of what each case removes.
(
    SELECT level, zone, year, m[1] AS mu, s[1] AS sigma,
        m[2] AS mu_without_r, s[2] AS sigma_without_r, m[3] AS mu_without_c, s[3] AS sigma_without_c,
        m[4] AS mu_without_p, s[4] AS sigma_without_p, m[5] AS mu_without_i, s[5] AS sigma_without_i,
        m[6] AS mu_without_t, s[6] AS sigma_without_t
    FROM (
        SELECT *, [if(mean > 0, exp(-1.1315) * mean ** 0.8988, 0) FOR mean IN m] AS s
        FROM (
            SELECT *, list_transform(removed, lambda e, n: if(n = 1, total, greatest(0, total - e)) / $year_hours(year)) AS m
            FROM $1
        )
    )
)
