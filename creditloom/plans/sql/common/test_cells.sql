-- The same for the features of the applications to be scored.
test_texts AS (
    FROM (SELECT sk_id_curr AS id, COLUMNS(* EXCLUDE (sk_id_curr))::VARCHAR FROM application_test)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
test_cells AS MATERIALIZED (
    SELECT id, column_name, type = 'VARCHAR' AS is_text,
           CASE type WHEN 'VARCHAR' THEN NULL WHEN 'BOOLEAN' THEN (text = 'true')::DOUBLE
               ELSE text::DOUBLE END AS number,
           CASE WHEN isfinite(number) THEN number END AS finite,
           CASE WHEN number IS NULL OR isnan(number) THEN 0 ELSE number END AS filled,
           CASE WHEN is_text THEN coalesce(nullif(text, ''), 'unknown') END AS category
    FROM test_texts JOIN pragma_table_info('application_test') ON name = column_name
)
