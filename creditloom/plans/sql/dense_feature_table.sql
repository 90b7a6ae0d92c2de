WITH $train_cells,
$subsets,
vocabulary AS (
    SELECT column_name, list(category ORDER BY n DESC, category) AS categories
    FROM (SELECT column_name, category, count(*) AS n FROM cells JOIN subsets ON id = sk_id_curr
          WHERE data_type = 'string' AND subset = 'train' GROUP BY ALL)
    GROUP BY column_name
),
parts AS (
    SELECT id, data_type <> 'string' AS is_number, ordinal,
           IF(is_number, [filled], [(known = category)::DOUBLE FOR known IN categories]) AS part
    FROM cells LEFT JOIN vocabulary USING (column_name) WHERE is_feature
)
SELECT sk_id_curr, subset, target::DOUBLE AS label, flatten(list(part ORDER BY is_number, ordinal)) AS features
FROM parts JOIN subsets ON id = sk_id_curr GROUP BY ALL
