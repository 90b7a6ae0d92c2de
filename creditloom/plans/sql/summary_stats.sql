WITH $train_cells
SELECT column_name, IF(c.data_type = 'string', count(text), count(finite)) AS n_values,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value, min(finite) AS min_value,
       max(finite) AS max_value,
       min(text) FILTER (c.data_type = 'string') AS min_text, max(text) FILTER (c.data_type = 'string') AS max_text
FROM columns c LEFT JOIN cells USING (column_name) WHERE c.data_type <> 'boolean' GROUP BY column_name, c.data_type
