WITH $train_cells,
$test_cells,
$indexes
SELECT id AS sk_id_curr, sum(size)::INT AS n_slots,
       coalesce(list((start + index)::INT ORDER BY start + index) FILTER (index < size), []) AS hot_positions,
       (count(*) FILTER (index = size))::INT AS n_unseen
FROM indexes GROUP BY id
