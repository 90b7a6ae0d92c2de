-- Every field of every non-empty CSV line, null where it is missing, and which types its text fits.
headers AS (
    SELECT file_name, table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS ordinal,
           len(names) AS width
    FROM (SELECT *, string_split(header_line, ',') AS names FROM csv_files)
),
split_lines AS (
    SELECT line_id, file_name, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS parts
    FROM csv_lines WHERE regexp_matches(line, '[^\x00-\x20]')
),
raw_fields AS (
    SELECT line_id, file_name, table_name, column_name, ordinal, len(parts) > width AS is_rejected,
           IF(parts[ordinal] LIKE '"%"', replace(parts[ordinal][2:-2], '""', '"'), parts[ordinal]) AS raw
    FROM split_lines JOIN headers USING (file_name)
),
fields AS MATERIALIZED (
    SELECT *,
           CASE WHEN raw NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
                                 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                THEN raw END AS text,
           regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_whole,
           regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_decimal,
           lower(text) IN ('true', 'false') AS is_truth
    FROM raw_fields
),
declared AS (
    SELECT fields.*, text IS NOT NULL
           AND CASE type WHEN 'BIGINT' THEN is_whole WHEN 'DOUBLE' THEN is_decimal WHEN 'BOOLEAN' THEN is_truth
               ELSE true END AS fits
    FROM fields LEFT JOIN pragma_table_info('application_train') ON name = column_name
)
