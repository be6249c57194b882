-- Mean percentage error per year and sector, where every region has one.
SELECT year, sector, regions, count(ape_pct) AS regions_defined,
    count(*) FILTER (reference_kind = 'projected') AS projected_regions,
    if(regions_defined = regions, avg(ape_pct), NULL) AS mape_pct
FROM balance_ape
JOIN (SELECT year, count(*) AS regions FROM project_balance JOIN region_layer USING (region_code) GROUP BY year) USING (year)
GROUP BY year, sector, regions
