WITH $bureau_scores,
ranked AS (
    SELECT score_column, target, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
           avg(target) OVER down AS precision_here,
           sum(target) OVER up / sum(target) OVER own - sum(1 - target) OVER up / sum(1 - target) OVER own AS gap
    FROM scores
    WINDOW own AS (PARTITION BY score_column), up AS (own ORDER BY score), down AS (own ORDER BY score DESC)
)
SELECT score_column, count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       (sum(mid_rank * target) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc,
       CASE WHEN auc IS NOT NULL THEN max(abs(gap)) END AS ks,
       CASE WHEN auc IS NOT NULL THEN avg(precision_here) FILTER (target = 1) END AS average_precision
FROM score_columns LEFT JOIN ranked USING (score_column) GROUP BY score_column
