-- The regulated billing feed with repaired, standard place names.
WITH repaired AS (
    SELECT * REPLACE ($repair_encoding(region) AS region, $repair_encoding(comuna) AS comuna) FROM tariff_billing
),
cleaned AS (SELECT * REPLACE ($billed_region(region) AS region) FROM repaired)
SELECT CASE WHEN anio BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12 THEN make_date(anio, mes, 1) END AS month,
    region, region_code, $billed_place(comuna) AS billed_name, tipo_clientes AS customer_type, energia_kwh AS kwh
FROM cleaned
LEFT JOIN region_layer USING (region)
