WITH $current_versions,
$outcomes,
versions AS (
    SELECT sk_id_curr, 1 AS preference, 'feed' AS feature_source, amt_income_total, amt_credit, days_birth
    FROM current_versions
    UNION ALL SELECT sk_id_curr, 2, 'test', amt_income_total, amt_credit, days_birth FROM application_test
    UNION ALL SELECT sk_id_curr, 3, 'train', amt_income_total, amt_credit, days_birth FROM application_train
),
chosen AS (FROM versions QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY preference) = 1)
SELECT sk_id_curr, coalesce(o.target, t.target) AS target, feature_source,
       IF(o.target IS NULL, 'train', 'outcome') AS label_source,
       c.amt_income_total, c.amt_credit, c.days_birth
FROM chosen c LEFT JOIN outcomes o USING (sk_id_curr) LEFT JOIN application_train t USING (sk_id_curr)
WHERE coalesce(o.target, t.target) IS NOT NULL
