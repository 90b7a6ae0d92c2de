WITH $train_cells
SELECT column_name, label AS target, count(finite) AS n_values, avg(finite) AS mean_value,
       stddev_samp(finite) AS stddev_value, min(finite) AS min_value, max(finite) AS max_value
FROM cells WHERE is_feature AND data_type IN ('bigint', 'double') GROUP BY ALL
