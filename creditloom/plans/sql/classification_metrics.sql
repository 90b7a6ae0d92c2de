WITH $bureau_scores
SELECT score_column, count(score) AS n_rows, $confusion, $f1_weighted
FROM score_columns LEFT JOIN scores USING (score_column) GROUP BY score_column
