-- The last usable report on each loan.
outcomes AS (
    SELECT sk_id_curr, target FROM loan_outcomes WHERE target IS NOT NULL AND sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY observed_at DESC NULLS LAST, outcome_id DESC) = 1
)
