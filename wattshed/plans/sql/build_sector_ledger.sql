-- Both billing feeds as one monthly ledger by sector.
WITH energy AS (
    SELECT month, region, billed_name, sector, coalesce(kwh, 0) / 1000 * weight AS mwh
    FROM clean_tariff_billing
    JOIN (VALUES ('Residencial', 'R', 1), ('No Residencial', 'C', 0.5), ('No Residencial', 'P', 0.5))
        AS weights(customer_type, sector, weight) USING (customer_type)
    UNION ALL
    SELECT month, region, billed_name, sector, mwh
    FROM clean_contract_sales AS s
    JOIN classify_customer_sectors AS c
        ON s.customer IS NOT DISTINCT FROM c.customer
        AND s.economic_sector = c.economic_sector AND s.subsector = c.subsector
    WHERE sector != 'Other'
),
signed AS (
    SELECT month, region, billed_name, commune, $sector_sums(mwh)
    FROM energy
    JOIN match_commune_names USING (billed_name)
    WHERE year(month) BETWEEN 2018 AND 2021 AND region IS NOT NULL AND commune IS NOT NULL
    GROUP BY ALL
)
SELECT month, region, billed_name, commune, abs(COLUMNS('^mwh_.$')),
    abs(mwh_r) + abs(mwh_c) + abs(mwh_p) + abs(mwh_i) + abs(mwh_t) AS total_mwh
FROM signed
