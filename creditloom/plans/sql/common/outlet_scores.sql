-- Each past application's outlet and main bureau score, which is null unless finite.
outlet_scores AS (
    SELECT sk_id_curr, target, coalesce(nullif(outlet_code, ''), 'unknown') AS outlet_code,
           CASE WHEN isfinite(ext_risk_2) THEN ext_risk_2 END AS score
    FROM application_train
)
