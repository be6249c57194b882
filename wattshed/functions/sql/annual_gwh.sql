-- A subquery with the yearly GWh of an hourly reconstruction, per value of its columns other than time and energy.
(
    SELECT * EXCLUDE (ts, total_mwh, mwh_r, mwh_c, mwh_p, mwh_i, mwh_t), year(ts)::INT AS year,
        count(total_mwh) AS hours, coalesce(sum(total_mwh), 0) / 1000 AS total_gwh,
        coalesce(sum(mwh_r), 0) / 1000 AS gwh_r, coalesce(sum(mwh_c), 0) / 1000 AS gwh_c,
        coalesce(sum(mwh_p), 0) / 1000 AS gwh_p, coalesce(sum(mwh_i), 0) / 1000 AS gwh_i,
        coalesce(sum(mwh_t), 0) / 1000 AS gwh_t
    FROM $1
    GROUP BY ALL
)
