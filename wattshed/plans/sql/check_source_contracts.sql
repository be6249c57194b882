-- Violations of each source's rules.
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'commune_demand' AS source, unnest(['null_value', 'repeated_key']) AS rule, count(*) AS row_count,
        unnest([
            count(*) FILTER (comuna IS NULL OR demanda_mwh IS NULL), count(*) - count(DISTINCT (barra_id, valid_time))
        ]) AS violations
    FROM commune_demand
    UNION ALL
    SELECT 'system_demand', unnest(['null_value', 'repeated_key']), count(*),
        unnest([count(*) - count(demanda_neta_mwh + gen_erv_mwh), count(*) - count(DISTINCT fecha_hora)])
    FROM system_demand
    UNION ALL
    SELECT 'energy_balance', unnest(['null_value', 'repeated_key']), count(*),
        unnest([count(*) - count(valor), count(*) - count(DISTINCT (anio, region_code, sector))])
    FROM energy_balance
    UNION ALL
    SELECT 'tariff_billing', 'bad_period', count(*),
        count(*) - count(*) FILTER (anio BETWEEN 1900 AND 2100 AND mes BETWEEN 1 AND 12)
    FROM tariff_billing
    UNION ALL
    SELECT 'contract_sales', unnest(['bad_period', 'bad_number']), count(*),
        unnest([
            count(*) - count(*) FILTER (anio BETWEEN 1900 AND 2100 AND nro_mes BETWEEN 1 AND 12),
            count(*) - count($locale_number(retiro_energia_mwh))
        ])
    FROM contract_sales
    UNION ALL
    SELECT 'school_registry', 'unknown_ownership', count(*),
        count(*) FILTER (estado_estab = 1 AND coalesce(cod_depe2, 0) NOT BETWEEN 1 AND 5)
    FROM school_registry
)
