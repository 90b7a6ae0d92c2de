WITH sides AS (
    SELECT NULL::DATE AS week, amt_income_total, amt_credit, days_birth::DOUBLE AS days_birth FROM application_train
    UNION ALL
    SELECT date_trunc('week', changed_at)::DATE, amt_income_total, amt_credit, days_birth
    FROM (SELECT DISTINCT * FROM application_feed) WHERE changed_at IS NOT NULL
),
cells AS (FROM sides UNPIVOT INCLUDE NULLS (number FOR column_name IN (amt_income_total, amt_credit, days_birth))),
spans AS (SELECT column_name, min(number) AS low, max(number) AS high FROM cells
    WHERE week IS NULL AND isfinite(number) GROUP BY ALL),
binned AS (
    SELECT week, column_name, count(*) AS n,
           CASE WHEN isfinite(number) THEN len([i FOR i IN range(1, 50) IF low + i * ((high - low) / 50) <= number])
               ELSE -1 END AS bin_no
    FROM cells LEFT JOIN spans USING (column_name) GROUP BY ALL
),
counts AS (
    SELECT week_start, column_name, bin_no, sum(IF(week IS NULL, n, 0)) + 0.5::DOUBLE AS before,
           sum(IF(week IS NULL, 0, n)) AS arrived
    FROM (SELECT DISTINCT week AS week_start FROM binned WHERE week IS NOT NULL) JOIN binned
        ON week IS NULL OR week = week_start
    GROUP BY ALL
),
shares AS (
    SELECT *, before / sum(before) OVER own AS p, (arrived + 0.5::DOUBLE) / sum(arrived + 0.5::DOUBLE) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY week_start, column_name)
)
SELECT week_start, column_name, sum(arrived)::BIGINT AS n_messages, sum((p - q) * ln(p / q)) AS psi FROM shares
GROUP BY ALL
