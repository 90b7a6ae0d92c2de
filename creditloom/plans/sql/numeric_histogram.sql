WITH $train_cells,
$bins
SELECT * EXCLUDE (n_default) FROM bins WHERE column_name IN ('amt_income_total', 'amt_credit', 'days_birth')
