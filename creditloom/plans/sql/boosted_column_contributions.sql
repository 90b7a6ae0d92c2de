WITH RECURSIVE nodes AS (FROM model_trees WHERE model_name = 'boosted'),
$test_cells,
$walks
SELECT id AS sk_id_curr, credited AS column_name, count(*)::INT AS n_steps, sum(move) AS contribution
FROM steps WHERE credited IS NOT NULL GROUP BY ALL
