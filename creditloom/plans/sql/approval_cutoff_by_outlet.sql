WITH $outlet_scores,
approvals AS (
    SELECT outlet_code, score, count(*) OVER up AS approved, sum(target) OVER up AS defaults,
           20 * defaults <= approved AS qualifies
    FROM outlet_scores WHERE score IS NOT NULL WINDOW up AS (PARTITION BY outlet_code ORDER BY score)
)
SELECT outlet_code, count(*) AS n_rows, max(score) FILTER (qualifies) AS cutoff,
       coalesce(arg_max(approved, score) FILTER (qualifies), 0) AS n_approved,
       coalesce(arg_max(defaults, score) FILTER (qualifies), 0)::BIGINT AS n_default,
       n_approved / n_rows AS approval_rate
FROM approvals GROUP BY outlet_code
