-- mu and sigma without each sector, from the shares of the named table.
mu * (1 - coalesce($1.share_r, 0)) AS mu_without_r, sigma * (1 - coalesce($1.share_r, 0)) AS sigma_without_r,
mu * (1 - coalesce($1.share_c, 0)) AS mu_without_c, sigma * (1 - coalesce($1.share_c, 0)) AS sigma_without_c,
mu * (1 - coalesce($1.share_p, 0)) AS mu_without_p, sigma * (1 - coalesce($1.share_p, 0)) AS sigma_without_p,
mu * (1 - coalesce($1.share_i, 0)) AS mu_without_i, sigma * (1 - coalesce($1.share_i, 0)) AS sigma_without_i,
mu * (1 - coalesce($1.share_t, 0)) AS mu_without_t, sigma * (1 - coalesce($1.share_t, 0)) AS sigma_without_t
