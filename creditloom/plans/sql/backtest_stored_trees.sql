WITH RECURSIVE nodes AS (FROM model_trees),
$test_cells,
$walks,
$outcomes
SELECT model_name, count(score) AS n_rows, $confusion, avg(pow(score - target, 2)) AS brier
FROM (VALUES ('boosted'), ('forest')) AS models(model_name)
LEFT JOIN (FROM tree_scores JOIN outcomes ON id = sk_id_curr) USING (model_name)
GROUP BY model_name
