WITH $outlet_scores,
placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY score DESC, sk_id_curr) - 1) // count(*) OVER ())::INT AS decile
    FROM outlet_scores WHERE score IS NOT NULL
)
SELECT decile, count(*) AS n_rows, sum(target)::BIGINT AS n_default, min(score) AS min_score, max(score) AS max_score,
       avg(target) AS default_rate,
       sum(sum(target)) OVER (ORDER BY decile) / (SELECT nullif(sum(target), 0) FROM placed) AS captured_share,
       avg(target) / (SELECT nullif(avg(target), 0) FROM placed) AS lift
FROM placed GROUP BY decile
