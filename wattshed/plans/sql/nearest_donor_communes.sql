-- The three nearest billed communes of each unbilled one.
SELECT commune, (row_number() OVER (PARTITION BY commune ORDER BY distance_m, donor))::INT AS donor_rank, donor, distance_m
FROM commune_distances
WHERE NOT billed
QUALIFY donor_rank <= 3
