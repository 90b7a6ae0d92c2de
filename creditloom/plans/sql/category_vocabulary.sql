WITH $train_cells,
$subsets
SELECT column_name, category, count(*) AS n_rows,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_index,
       (row_number() OVER (ORDER BY ordinal, count(*) DESC, category) - 1)::INT AS feature_position
FROM cells JOIN subsets ON id = sk_id_curr WHERE data_type = 'string' AND subset = 'train'
GROUP BY column_name, ordinal, category
