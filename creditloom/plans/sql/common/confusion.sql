count(*) FILTER (score > 0.5 AND target = 1) AS tp, count(*) FILTER (score > 0.5 AND target = 0) AS fp,
count(*) FILTER (score <= 0.5 AND target = 1) AS fn, count(*) FILTER (score <= 0.5 AND target = 0) AS tn,
(tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
CASE WHEN accuracy IS NOT NULL THEN coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) END AS f1_binary
