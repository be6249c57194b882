-- The usable rows of the large-customer feed.
WITH cleaned AS (
    SELECT * REPLACE ($billed_region(region) AS region),
        $billed_place(comuna) AS billed_name, $locale_number(retiro_energia_mwh) AS mwh
    FROM contract_sales
    WHERE region IS NOT NULL AND sector_economico IS NOT NULL AND subsector_economico IS NOT NULL
)
SELECT anio AS year,
    CASE WHEN anio BETWEEN 1900 AND 2100 AND nro_mes BETWEEN 1 AND 12 THEN make_date(anio, nro_mes, 1) END AS month,
    razon_social_cliente AS customer, region, region_code, billed_name,
    sector_economico AS economic_sector, subsector_economico AS subsector, mwh
FROM cleaned
LEFT JOIN region_layer USING (region)
WHERE mwh IS NOT NULL AND billed_name IS NOT NULL
