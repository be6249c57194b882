-- The eight columns with this prefix, scaled.
$scaled($10) AS $10, $scaled($11) AS $11, $scaled($12) AS $12, $scaled($13) AS $13,
$scaled($14) AS $14, $scaled($15) AS $15, $scaled($16) AS $16, $scaled($17) AS $17
