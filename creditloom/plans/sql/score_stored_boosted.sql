WITH RECURSIVE nodes AS (FROM model_trees WHERE model_name = 'boosted'),
$test_cells,
$walks
SELECT id AS sk_id_curr, score AS probability, (score > 0.5)::INT AS prediction FROM tree_scores
