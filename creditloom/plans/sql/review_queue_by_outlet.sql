WITH usable AS (
    SELECT sk_id_curr, coalesce(nullif(outlet_code, ''), 'unknown') AS outlet_code, ext_risk_2, amt_credit
    FROM application_test WHERE isfinite(ext_risk_2)
)
SELECT sk_id_curr, outlet_code,
       row_number() OVER (PARTITION BY outlet_code ORDER BY ext_risk_2 DESC, sk_id_curr) AS queue_place,
       ext_risk_2, amt_credit
FROM usable QUALIFY queue_place <= ceil(count(*) OVER (PARTITION BY outlet_code) / 20)
