WITH $outlet_scores
SELECT outlet_code, count(*) AS n_rows, count(*) - count(score) AS n_unscored, $confusion, $f1_weighted
FROM outlet_scores GROUP BY outlet_code
