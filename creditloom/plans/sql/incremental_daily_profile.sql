WITH texts AS (
    FROM (SELECT received_at::DATE AS day, COLUMNS(* EXCLUDE (message_id, sk_id_curr))::VARCHAR
        FROM (SELECT DISTINCT * FROM application_feed))
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (day))))
),
numbers AS (
    SELECT day, column_name, CASE WHEN isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS finite
    FROM texts JOIN pragma_table_info('application_feed') ON name = column_name WHERE type IN ('BIGINT', 'DOUBLE')
)
SELECT load_date, column_name, count(finite) AS n_values, avg(finite) AS mean_value,
       stddev_samp(finite) AS stddev_value,
       min(finite) AS min_value, max(finite) AS max_value
FROM (SELECT DISTINCT day AS load_date FROM numbers) JOIN numbers ON day <= load_date GROUP BY ALL
