-- A subquery with the reconstructed total and sector demand of each row of a table of inputs and parameters.
(
    SELECT zone, ts, d[1] AS total_mwh,
        greatest(0, d[1] - d[2]) AS mwh_r, greatest(0, d[1] - d[3]) AS mwh_c, greatest(0, d[1] - d[4]) AS mwh_p,
        greatest(0, d[1] - d[5]) AS mwh_i, greatest(0, d[1] - d[6]) AS mwh_t
    FROM (SELECT *, [greatest(0, demand) FOR demand IN demands] AS d FROM $demand_without_sectors($1))
)
