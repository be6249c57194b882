-- Hourly temperature of every region.
SELECT zone AS region, ts, temp_c, method FROM zone_temperature WHERE level = 'region'
