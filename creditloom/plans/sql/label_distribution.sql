SELECT target, count(*) AS n_rows FROM application_train GROUP BY target
