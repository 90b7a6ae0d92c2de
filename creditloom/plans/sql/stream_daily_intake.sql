SELECT changed_at::DATE AS change_date, coalesce(nullif(outlet_code, ''), 'unknown') AS outlet_code,
       count(*) AS n_messages,
       count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
       count(*) FILTER (amt_income_total IS NULL OR isnan(amt_income_total)) AS n_missing_income,
       sum(amt_credit) FILTER (isfinite(amt_credit)) AS total_credit,
       avg(ext_risk_2) FILTER (isfinite(ext_risk_2)) AS mean_risk
FROM (SELECT DISTINCT * FROM application_feed) WHERE changed_at IS NOT NULL GROUP BY ALL
