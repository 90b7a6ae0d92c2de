WITH $train_cells,
$test_cells,
$indexes
FROM (SELECT id AS sk_id_curr, column_name || '_indexed' AS name, index FROM indexes)
PIVOT (any_value(index) FOR name IN (
    'outlet_code_indexed', 'contract_kind_indexed', 'owns_car_indexed', 'owns_home_indexed', 'income_kind_indexed',
    'education_level_indexed', 'family_status_indexed', 'housing_kind_indexed', 'occupation_indexed',
    'employer_sector_indexed', 'loan_purpose_indexed', 'region_name_indexed', 'apply_weekday_indexed',
    'wall_material_indexed'
))
