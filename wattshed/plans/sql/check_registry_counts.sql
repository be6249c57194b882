-- The registry's rows per code beside the published counts.
WITH published(column_name, code, expected) AS (
    VALUES ('cod_depe2', 1, 4696), ('cod_depe2', 2, 7658), ('cod_depe2', 3, 2183), ('cod_depe2', 4, 70),
        ('cod_depe2', 5, 2161), ('estado_estab', 1, 12038)
)
SELECT column_name, code, count(rbd) AS observed, expected::BIGINT AS expected, count(rbd) = expected AS passed
FROM published
LEFT JOIN school_registry ON code = if(column_name = 'cod_depe2', cod_depe2, estado_estab)
GROUP BY column_name, code, expected
