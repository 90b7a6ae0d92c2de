WITH $train_cells,
$test_cells,
spans AS (SELECT column_name, min(finite) AS low, max(finite) AS high FROM cells WHERE is_feature GROUP BY column_name),
sides AS (
    SELECT column_name, category, finite, count(*) AS before, 0 AS now FROM cells WHERE is_feature GROUP BY ALL
    UNION ALL SELECT column_name, category, finite, 0, count(*) FROM test_cells GROUP BY ALL
),
counts AS (
    SELECT column_name, category,
           CASE WHEN finite IS NULL THEN -1
                WHEN low < high THEN len([i FOR i IN range(1, 50) IF low + i * ((high - low) / 50) <= finite])
                ELSE 0 END AS bin_no,
           sum(before) + 0.5::DOUBLE AS before, sum(now) + 0.5::DOUBLE AS now
    FROM sides LEFT JOIN spans USING (column_name) GROUP BY ALL
),
shares AS (
    SELECT column_name, before / sum(before) OVER own AS p, now / sum(now) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, count(p) AS n_groups, coalesce(sum((p - q) * ln(p / q)), 0) AS psi
FROM columns LEFT JOIN shares USING (column_name) WHERE is_feature GROUP BY column_name
