WITH $train_cells
SELECT column_name, c.ordinal::INT AS ordinal, c.data_type,
       CASE WHEN column_name = 'sk_id_curr' THEN 'id' WHEN column_name = 'target' THEN 'label'
            WHEN c.data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
       IF(role = 'numeric', 1, count(DISTINCT category)) AS n_inputs
FROM columns c LEFT JOIN cells USING (column_name) GROUP BY column_name, c.ordinal, c.data_type
