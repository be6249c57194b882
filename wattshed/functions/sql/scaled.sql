-- A column scaled by its extremes over the training rows of the window named scaler.
($1 - min($1) FILTER (split = 'train') OVER scaler)
/ coalesce(nullif(max($1) FILTER (split = 'train') OVER scaler - min($1) FILTER (split = 'train') OVER scaler, 0), 1)
