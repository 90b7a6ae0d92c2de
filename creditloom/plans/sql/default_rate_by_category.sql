WITH $train_cells
SELECT column_name, category, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_default, avg(label) AS default_rate,
       avg(label) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
FROM cells WHERE data_type = 'string' GROUP BY column_name, category
