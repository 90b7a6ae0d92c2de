(SELECT 'application_train' AS table_name, sk_id_curr, target, amt_income_total, amt_credit, days_birth
 FROM application_train ORDER BY sk_id_curr LIMIT 20)
UNION ALL
(SELECT 'application_test', sk_id_curr, NULL, amt_income_total, amt_credit, days_birth
 FROM application_test ORDER BY sk_id_curr LIMIT 20)
