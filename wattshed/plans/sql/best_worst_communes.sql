-- The five best and five worst predicted communes.
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY direction * mae, zone))::INT AS place, zone AS commune, mae, rmse
FROM backtest_zone_errors, (VALUES ('best', 1), ('worst', -1)) AS sides(side, direction)
WHERE level = 'commune'
QUALIFY place <= 5
