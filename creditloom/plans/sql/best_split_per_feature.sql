WITH $train_cells,
levels AS (
    SELECT column_name, filled, count(*) AS n, sum(label) AS bad
    FROM cells WHERE is_feature AND data_type <> 'string' GROUP BY ALL
),
cuts AS (
    SELECT column_name, filled AS split_value, (sum(n) OVER below)::BIGINT AS n_left,
           (sum(n) OVER rest)::BIGINT AS n_right,
           sum(bad) OVER below / n_left AS l, sum(bad) OVER rest / n_right AS r
    FROM levels
    WINDOW below AS (PARTITION BY column_name ORDER BY filled ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           rest AS (PARTITION BY column_name ORDER BY filled ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
gains AS (
    SELECT *, n_left + n_right AS n, (n_left * l + n_right * r) / n AS p,
           IF(l = r, 0, 2 * p * (1 - p) - n_left / n * 2 * l * (1 - l) - n_right / n * 2 * r * (1 - r)) AS gain
    FROM cuts WHERE n_left > 0
),
tied AS (FROM gains QUALIFY gain >= max(gain) OVER (PARTITION BY column_name) * (1 - 1e-9))
SELECT column_name, split_value, gain, n_left, n_right, l AS default_rate_left, r AS default_rate_right
FROM tied QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY split_value) = 1
