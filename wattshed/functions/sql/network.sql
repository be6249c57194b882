-- The output of the supplied network on a row joined to shape_model. The argument lists the sector shares
-- to use, in the order R, C, P, I, T. The values between layers travel in the bias field of an empty layer.
list_reduce(
    layers,
    lambda carried, layer: {
        'activation': '',
        'weights': []::DOUBLE[][],
        'bias': list_transform(
            list_transform(layer.weights, lambda w, j: layer.bias[j] + list_dot_product(w, carried.bias)),
            lambda v: if(layer.activation = 'elu' AND v < 0, exp(v) - 1, v))
    },
    {
        'activation': '',
        'weights': []::DOUBLE[][],
        'bias': [
            hour_sin, hour_cos, dow_sin, dow_cos, doy_sin, doy_cos, is_working_day, is_holiday, is_weekend,
            zone_share, $1[4], $1[1], $1[2], $1[3], $1[5], is_commune
        ] || list_transform(
            [temp_lag0, temp_lag1, temp_lag2, temp_lag3, temp_lag4, temp_lag5, temp_lag6, temp_lag7],
            lambda t, k: (t - temp_min[k]) / (temp_max[k] - temp_min[k]))
    }
).bias[1]
