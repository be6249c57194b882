-- Every commune of the layer with its back-test error, if it was scored.
SELECT commune, cod_comuna, region, hours, mae, rmse, nrmse_pct, actual_twh, predicted_twh,
    len(flatten(flatten(geometry))) AS points
FROM keyed_communes
LEFT JOIN backtest_errors_by_level ON level = 'commune' AND zone = commune
