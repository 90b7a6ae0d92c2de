WITH $train_cells,
$bins,
numbers AS (
    SELECT column_name, count(finite)::DOUBLE AS "count", avg(finite) AS mean, stddev_samp(finite) AS stddev,
           min(finite) AS "min", max(finite) AS "max"
    FROM columns c LEFT JOIN cells USING (column_name) WHERE c.data_type IN ('bigint', 'double') GROUP BY column_name
),
texts AS (
    SELECT column_name, count(text) AS n, min(text) AS lowest, max(text) AS highest
    FROM columns c LEFT JOIN cells USING (column_name) WHERE c.data_type = 'string' GROUP BY column_name
)
SELECT 'schema' AS section, column_name, 'type' AS item, NULL::DOUBLE AS num_value, data_type AS text_value FROM columns
UNION ALL SELECT 'summary', column_name, item, figure, NULL
          FROM numbers UNPIVOT INCLUDE NULLS (figure FOR item IN ("count", mean, stddev, "min", "max"))
UNION ALL SELECT 'summary', column_name, 'count', n, NULL FROM texts
UNION ALL SELECT 'summary', column_name, 'min', NULL, lowest FROM texts
UNION ALL SELECT 'summary', column_name, 'max', NULL, highest FROM texts
UNION ALL SELECT 'label', 'target', target::VARCHAR, count(*), NULL FROM application_train GROUP BY target
UNION ALL SELECT 'histogram', column_name, bin_no::VARCHAR, n_rows, NULL FROM bins
          WHERE column_name IN ('amt_income_total', 'amt_credit', 'days_birth')
