-- Balance values of at least 1000 GWh and twenty times their median.
SELECT anio AS year, region_code, sector, valor AS gwh,
    median(valor) OVER (PARTITION BY region_code, sector) AS median_gwh, valor / median_gwh AS ratio
FROM energy_balance
QUALIFY median_gwh > 0 AND valor >= 1000 AND ratio >= 20
