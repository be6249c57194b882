-- Percentage error of the reconstruction against the balance.
SELECT *, 100 * abs(model_gwh - reference_gwh) / nullif(abs(reference_gwh), 0) AS ape_pct
FROM (
    SELECT region, year, unnest(['R', 'C', 'P', 'I', 'T', 'Total']) AS sector,
        unnest([m.gwh_r, m.gwh_c, m.gwh_p, m.gwh_i, m.gwh_t, m.total_gwh]) AS model_gwh,
        unnest([b.gwh_r, b.gwh_c, b.gwh_p, b.gwh_i, b.gwh_t, b.total_gwh]) AS reference_gwh,
        if(projected, 'projected', 'observed') AS reference_kind
    FROM region_annual_layer AS m
    JOIN region_layer USING (region)
    JOIN project_balance AS b USING (region_code, year)
)
