WITH $test_cells,
$contributions
SELECT id AS sk_id_curr, row_number() OVER (PARTITION BY id ORDER BY contribution DESC, column_name)::INT AS reason_no,
       column_name, contribution
FROM contributions WHERE contribution > 0 QUALIFY reason_no <= 3
