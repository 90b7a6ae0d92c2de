WITH $test_cells,
$contributions,
margins AS (
    SELECT sk_id_curr, $intercept + coalesce(sum(contribution), 0) AS margin
    FROM application_test LEFT JOIN contributions ON id = sk_id_curr GROUP BY sk_id_curr
)
SELECT *, 1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS prediction FROM margins
