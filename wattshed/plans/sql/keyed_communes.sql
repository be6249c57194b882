-- The commune layer with name keys and region codes.
SELECT $name_key(comuna) AS commune, cod_comuna, region, region_code, c.geometry
FROM commune_layer AS c
LEFT JOIN region_layer USING (region)
