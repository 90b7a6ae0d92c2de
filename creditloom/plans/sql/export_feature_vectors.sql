WITH $train_cells,
$test_cells,
$subsets,
layout AS (
    SELECT column_name, category, count(*) AS n,
           (row_number() OVER (ORDER BY data_type <> 'string', ordinal, n DESC, category) - 1)::INT AS place
    FROM cells JOIN subsets ON id = sk_id_curr WHERE is_feature AND subset = 'train'
    GROUP BY column_name, category, data_type, ordinal
),
all_cells AS (
    SELECT subset, id, target::DOUBLE AS label, column_name, category, filled FROM cells JOIN subsets ON id = sk_id_curr
    UNION ALL
    SELECT 'test', id, NULL, column_name, category, filled FROM test_cells
),
entries AS (
    SELECT subset, id, label, place, IF(c.category IS NULL, filled, 1) AS entry
    FROM all_cells c JOIN layout l ON c.column_name = l.column_name AND c.category IS NOT DISTINCT FROM l.category
)
SELECT subset, id AS sk_id_curr, label, (SELECT count(*) FROM layout)::INT AS n_slots,
       coalesce(list(place ORDER BY place) FILTER (entry <> 0), []) AS positions,
       coalesce(list(entry ORDER BY place) FILTER (entry <> 0), []) AS entries
FROM entries GROUP BY subset, id, label
