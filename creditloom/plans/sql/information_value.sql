WITH $train_cells,
grouped AS (
    SELECT column_name, label, category AS part FROM cells WHERE data_type = 'string'
    UNION ALL
    SELECT column_name, label, 'missing' FROM cells
    WHERE is_feature AND data_type <> 'string' AND (number IS NULL OR isnan(number))
    UNION ALL
    SELECT column_name, label, (10 * (rank() OVER (PARTITION BY column_name ORDER BY number) - 1)
                                // count(*) OVER (PARTITION BY column_name))::VARCHAR
    FROM cells WHERE is_feature AND NOT isnan(number)
),
counts AS (
    SELECT column_name, sum(label) + 0.5::DOUBLE AS bad, sum(1 - label) + 0.5::DOUBLE AS good
    FROM grouped GROUP BY column_name, part
),
shares AS (
    SELECT column_name, bad / sum(bad) OVER own AS p, good / sum(good) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY column_name)
)
SELECT column_name, count(p) AS n_groups, coalesce(sum((p - q) * ln(p / q)), 0) AS information_value
FROM columns LEFT JOIN shares USING (column_name) WHERE is_feature GROUP BY column_name
