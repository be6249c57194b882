-- Hourly temperature of every commune, over its urban areas.
SELECT zone AS commune, ts, temp_c, method FROM zone_temperature WHERE level = 'commune'
