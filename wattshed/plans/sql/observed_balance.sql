-- The published balance with a column per sector, and its shares.
WITH wide AS (
    SELECT region_code, year, $sector_sums(gwh)
    FROM (
        SELECT region_code, anio AS year, sector[1] AS sector, valor AS gwh
        FROM energy_balance
        WHERE valor IS NOT NULL AND sector IN ('Residencial', 'Comercial', 'Público', 'Industrial', 'Transporte')
    )
    GROUP BY ALL
)
SELECT *, if(sum(total_gwh) OVER year > 0, total_gwh / sum(total_gwh) OVER year, 0) AS zone_share, $sector_shares(gwh)
FROM wide
WINDOW year AS (PARTITION BY year)
