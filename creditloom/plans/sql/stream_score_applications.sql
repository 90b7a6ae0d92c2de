WITH $current_versions,
texts AS (
    FROM (SELECT sk_id_curr AS id, message_id AS version,
                 COLUMNS(* EXCLUDE (sk_id_curr, message_id, changed_at, received_at, clerk_note))::VARCHAR
                     FROM current_versions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (id, version))))
),
terms AS (
    SELECT id, version, weight * CASE type WHEN 'VARCHAR' THEN (coalesce(nullif(text, ''), 'unknown') = category)::INT
                                           WHEN 'BOOLEAN' THEN (text = 'true')::INT
                                           ELSE nullif(text::DOUBLE, 'nan'::DOUBLE) END AS term
    FROM texts JOIN pragma_table_info('application_feed') ON name = column_name
    LEFT JOIN model_weights USING (column_name)
),
margins AS (SELECT id, version, $intercept + coalesce(sum(term), 0) AS margin FROM terms GROUP BY id, version)
SELECT id AS sk_id_curr, version AS message_id, 1 / (1 + exp(-margin)) AS probability,
       (probability > 0.5)::INT AS prediction
FROM margins
