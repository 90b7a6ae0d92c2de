WITH $train_cells,
$test_cells,
folded AS (
    SELECT id, label, column_name, category, (('0x' || md5('1234:fold:' || id)[:8])::BIGINT % 5)::INT AS fold
    FROM cells WHERE data_type = 'string'
),
counts AS (SELECT column_name, category, fold, count(*) AS n, sum(label) AS d FROM folded GROUP BY ALL),
wanted AS (
    SELECT 'application_train' AS table_name, id, fold, column_name, category FROM folded
    UNION ALL
    SELECT 'application_test', id, NULL, column_name, category FROM test_cells WHERE is_text
),
rates AS (
    SELECT table_name, id, w.fold, w.column_name,
           (sum(IF(c.category = w.category, d, 0)) + 20 * sum(d) / sum(n))
               / (sum(IF(c.category = w.category, n, 0)) + 20) AS rate
    FROM wanted w LEFT JOIN counts c ON c.column_name = w.column_name AND c.fold IS DISTINCT FROM w.fold
    GROUP BY ALL
)
SELECT table_name, id AS sk_id_curr, fold,
       max(rate) FILTER (column_name = 'outlet_code') AS outlet_code_encoded,
       max(rate) FILTER (column_name = 'contract_kind') AS contract_kind_encoded,
       max(rate) FILTER (column_name = 'owns_car') AS owns_car_encoded,
       max(rate) FILTER (column_name = 'owns_home') AS owns_home_encoded,
       max(rate) FILTER (column_name = 'income_kind') AS income_kind_encoded,
       max(rate) FILTER (column_name = 'education_level') AS education_level_encoded,
       max(rate) FILTER (column_name = 'family_status') AS family_status_encoded,
       max(rate) FILTER (column_name = 'housing_kind') AS housing_kind_encoded,
       max(rate) FILTER (column_name = 'occupation') AS occupation_encoded,
       max(rate) FILTER (column_name = 'employer_sector') AS employer_sector_encoded,
       max(rate) FILTER (column_name = 'loan_purpose') AS loan_purpose_encoded,
       max(rate) FILTER (column_name = 'region_name') AS region_name_encoded,
       max(rate) FILTER (column_name = 'apply_weekday') AS apply_weekday_encoded,
       max(rate) FILTER (column_name = 'wall_material') AS wall_material_encoded
FROM rates GROUP BY ALL
