-- Reconstructed GWh per region and year.
SELECT region, year, cod_region, hours, total_gwh, COLUMNS('^gwh_.$'), len(flatten(flatten(geometry))) AS points
FROM $annual_gwh(reconstruct_region_demand)
JOIN region_layer USING (region)
