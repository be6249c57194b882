-- Signed regulated energy per month and place, once all deliveries are in.
SELECT month, region, billed_name, count(*) AS row_count,
    coalesce(sum(kwh) FILTER (customer_type = 'Residencial'), 0) / 1000 AS mwh_r,
    coalesce(sum(kwh) FILTER (customer_type = 'No Residencial'), 0) / 2000 AS mwh_c,
    mwh_c AS mwh_p
FROM clean_tariff_billing
WHERE month IS NOT NULL AND region IS NOT NULL AND billed_name IS NOT NULL
    AND customer_type IN ('Residencial', 'No Residencial')
GROUP BY month, region, billed_name
