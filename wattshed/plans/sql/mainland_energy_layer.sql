-- Billed 2021 energy of the communes that reach into the mainland box. An edge reaches into it
-- if it starts there, or if it crosses the box's western side north of the corner.
SELECT commune, region, total_mwh, mwh_r, mwh_c, mwh_p, mwh_i, mwh_t
FROM (
    SELECT DISTINCT commune, region
    FROM $edges(keyed_communes)
    WHERE (a.lon >= -76 AND a.lat >= -56)
        OR ((a.lon < -76) != (b.lon < -76) AND a.lat + (b.lat - a.lat) * (-76 - a.lon) / (b.lon - a.lon) >= -56)
)
LEFT JOIN (SELECT commune, $sector_sums(mwh) FROM ledger_by_sector WHERE year(month) = 2021 GROUP BY ALL) USING (commune)
