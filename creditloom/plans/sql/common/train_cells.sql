-- Every cell of the training table, as text, as a number, and as the models see it.
columns AS (
    SELECT name AS column_name, cid + 1 AS ordinal,
           CASE type WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
           name NOT IN ('sk_id_curr', 'target') AS is_feature
    FROM pragma_table_info('application_train')
),
train_texts AS (
    FROM (SELECT sk_id_curr AS id, target AS label, COLUMNS(*)::VARCHAR FROM application_train)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id, label))))
),
cells AS MATERIALIZED (
    SELECT *,
           CASE data_type WHEN 'string' THEN NULL WHEN 'boolean' THEN (text = 'true')::DOUBLE
               ELSE text::DOUBLE END AS number,
           CASE WHEN isfinite(number) THEN number END AS finite,
           CASE WHEN number IS NULL OR isnan(number) THEN 0 ELSE number END AS filled,
           CASE WHEN data_type = 'string' THEN coalesce(nullif(text, ''), 'unknown') END AS category
    FROM train_texts JOIN columns USING (column_name)
)
