-- What each column adds to each new application's margin under the stored logistic model.
contributions AS (
    SELECT id, column_name,
           sum(weight * IF(is_text, coalesce(c.category = w.category, false)::INT, filled)) AS contribution
    FROM test_cells c JOIN model_weights w USING (column_name) GROUP BY ALL
)
