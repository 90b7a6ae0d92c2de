-- The newest message of each application.
current_versions AS (
    FROM application_feed WHERE sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1
)
