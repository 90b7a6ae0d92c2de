WITH $current_versions
SELECT sk_id_curr, 'kept' AS change_kind, NULL::BIGINT AS message_id, outlet_code, amt_income_total, amt_credit,
       ext_risk_2
FROM application_test ANTI JOIN current_versions USING (sk_id_curr)
UNION ALL
SELECT sk_id_curr, IF(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted'),
       message_id, outlet_code, amt_income_total, amt_credit, ext_risk_2
FROM current_versions
