WITH $csv_fields,
checked AS (
    SELECT line_id, file_name, max(try_cast(text AS BIGINT)) FILTER (column_name = 'sk_id_curr' AND is_whole) AS id,
           CASE WHEN bool_or(is_rejected) THEN 'too_many_fields'
                WHEN id IS NULL THEN 'bad_id'
                WHEN bool_or(column_name = 'target' AND coalesce(text, '') NOT IN ('0', '1')) THEN 'bad_target'
                WHEN bool_or(text IS NOT NULL AND NOT fits) THEN 'bad_value' END AS reason
    FROM declared GROUP BY line_id, file_name
)
SELECT line_id, file_name, reason FROM checked WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, file_name, 'repeated_id' FROM checked WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, id ORDER BY line_id) > 1
