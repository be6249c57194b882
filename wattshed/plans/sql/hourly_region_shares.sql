-- Each region's shares at every weather hour, frozen beyond the balance's years.
SELECT region, ts, share_year, zone_share, share_i, share_r, share_c, share_p, share_t
FROM (
    SELECT region, region_code, ts, least(greatest(year(ts), first), last)::INT AS share_year
    FROM region_layer, (SELECT DISTINCT valid_time AS ts FROM weather_grid),
        (SELECT min(year) AS first, max(year) AS last FROM observed_balance)
) AS h
LEFT JOIN observed_balance AS b ON b.region_code = h.region_code AND b.year = h.share_year
