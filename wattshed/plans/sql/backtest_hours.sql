-- The model table of 2021 with the supplied network's prediction.
SELECT f.*, demand_mwh AS actual_mwh, mu + sigma * $network(own_shares) AS predicted_mwh
FROM (
    SELECT *, [share_r, share_c, share_p, share_i, share_t] AS own_shares FROM assemble_features WHERE year(ts) = 2021
) AS f, shape_model
