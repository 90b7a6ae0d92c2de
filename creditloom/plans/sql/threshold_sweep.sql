WITH $bureau_scores,
evaluated AS (
    SELECT score_column, pct::INT AS threshold_pct, target, score > pct / 100 AS flagged
    FROM (FROM score_columns, range(101) AS thresholds(pct)) LEFT JOIN scores USING (score_column)
)
SELECT score_column, threshold_pct,
       count(*) FILTER (flagged AND target = 1) AS tp, count(*) FILTER (flagged AND target = 0) AS fp,
       count(*) FILTER (NOT flagged AND target = 1) AS fn, count(*) FILTER (NOT flagged AND target = 0) AS tn,
       (tp + tn) / nullif(count(target), 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision_1,
       tp / nullif(tp + fn, 0) AS recall_1, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_binary
FROM evaluated GROUP BY score_column, threshold_pct
