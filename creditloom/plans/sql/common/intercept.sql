(SELECT coalesce(sum(weight), 0) FROM model_weights WHERE column_name = '(intercept)')
