-- The ledger with one row per sector.
SELECT month, region, billed_name, commune,
    unnest(['R', 'C', 'P', 'I', 'T']) AS sector, unnest([mwh_r, mwh_c, mwh_p, mwh_i, mwh_t]) AS mwh
FROM build_sector_ledger
