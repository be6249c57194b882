-- A number written like 1.234,5, or null.
list_filter([try_cast(replace(replace($strip($1), '.', ''), ',', '.') AS DOUBLE)], lambda n: isfinite(n))[1]
