WITH $train_cells,
$test_cells
SELECT column_name, category, count(*) AS n_rows, count(*) / (SELECT count(*) FROM application_test) AS row_share,
       min(id) AS first_id
FROM test_cells ANTI JOIN cells USING (column_name, category) WHERE is_text GROUP BY column_name, category
