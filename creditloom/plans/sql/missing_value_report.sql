WITH $train_cells,
states AS (
    SELECT column_name, label, text IS NULL OR text = '' OR coalesce(isnan(number), false) AS is_missing,
           IF(data_type = 'string', text = 'unknown', number = 0) AS is_like_fill
    FROM cells
)
SELECT column_name, count(*) FILTER (is_missing) AS n_missing, avg(is_missing::INT) AS missing_share,
       count(*) FILTER (is_like_fill) AS n_like_fill, avg(label) FILTER (is_missing) AS default_rate_missing,
       avg(label) FILTER (NOT is_missing) AS default_rate_present
FROM columns LEFT JOIN states USING (column_name) WHERE is_feature GROUP BY column_name
