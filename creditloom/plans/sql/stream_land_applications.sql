SELECT DISTINCT message_id, sk_id_curr, IF(sk_id_curr IS NULL OR changed_at IS NULL, 'quarantined', 'landed') AS status,
       changed_at::DATE AS change_date, received_at > changed_at + INTERVAL 24 HOURS AS is_late,
       length(clerk_note)::INT AS note_length
FROM application_feed
