-- The sector of each distinct customer, declared sector and subsector.
WITH described AS (
    SELECT razon_social_cliente AS customer, sector_economico AS economic_sector, subsector_economico AS subsector,
        coalesce(lower($strip(sector_economico)), '') AS declared,
        coalesce(lower($strip(subsector_economico)), '') AS detail,
        count(*) AS row_count
    FROM contract_sales
    GROUP BY ALL
)
SELECT customer, economic_sector, subsector,
    CASE
        WHEN regexp_matches(upper(customer), 'METRO|EFE') THEN 'T'
        WHEN regexp_matches(upper(customer), 'HOSPITAL|CLINICA|UNIVERSIDAD|SALUD') THEN 'P'
        WHEN regexp_matches(upper(customer), 'MALL|SUPERMERCADO|INMOBILIARIA|CENCOSUD|WALMART|FALABELLA|SODIMAC')
            THEN 'C'
        WHEN declared = 'comercial' AND detail = 'industrias varias' THEN 'I'
        WHEN declared = 'transporte' AND detail != 'terrestre' THEN 'C'
        WHEN regexp_matches(declared, 'industrial|minero') THEN 'I'
        WHEN regexp_matches(declared, 'comercial') THEN 'C'
        WHEN regexp_matches(declared, 'público|publico|servicio') THEN 'P'
        WHEN regexp_matches(declared, 'transporte') THEN 'T'
        ELSE 'Other'
    END AS sector,
    row_count
FROM described
