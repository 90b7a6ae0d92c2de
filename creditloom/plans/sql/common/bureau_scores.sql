-- The finite scores of the three bureaus.
score_columns(score_column) AS (VALUES ('ext_risk_1'), ('ext_risk_2'), ('ext_risk_3')),
scores AS (
    SELECT score_column, score, target
    FROM application_train UNPIVOT (score FOR score_column IN (ext_risk_1, ext_risk_2, ext_risk_3))
    WHERE isfinite(score)
)
