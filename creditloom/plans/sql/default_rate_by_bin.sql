WITH $train_cells,
$bins
SELECT *, n_default / nullif(n_rows, 0) AS default_rate FROM bins WHERE column_name NOT IN ('sk_id_curr', 'target')
