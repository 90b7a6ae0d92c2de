WITH $subsets
SELECT in_sample, subset, target, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY in_sample, subset) AS class_share
FROM subsets GROUP BY in_sample, subset, target
