WITH RECURSIVE nodes AS (FROM model_trees WHERE model_name = 'forest'),
$test_cells,
$walks
SELECT id AS sk_id_curr, score AS probability, (score > 0.5)::INT AS prediction, n_votes::INT AS n_votes
FROM tree_scores
