WITH $current_versions,
$outcomes,
matched AS (
    SELECT date_trunc('week', changed_at)::DATE AS week_start, ext_risk_2 AS score, target
    FROM current_versions JOIN outcomes USING (sk_id_curr) WHERE changed_at IS NOT NULL AND isfinite(ext_risk_2)
)
SELECT week_start, count(*) AS n_rows, $confusion FROM matched GROUP BY week_start
