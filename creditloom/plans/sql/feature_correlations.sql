WITH $train_cells,
inputs AS (FROM columns WHERE data_type <> 'string' AND column_name <> 'sk_id_curr'),
varying AS (SELECT column_name FROM cells SEMI JOIN inputs USING (column_name)
            GROUP BY column_name HAVING min(filled) < max(filled) AND bool_and(isfinite(filled))),
usable AS (SELECT id, ordinal, filled FROM cells SEMI JOIN varying USING (column_name)),
found AS (
    SELECT a.ordinal AS first, b.ordinal AS second, corr(a.filled, b.filled) AS correlation
    FROM usable a JOIN usable b ON a.id = b.id AND a.ordinal < b.ordinal GROUP BY ALL
)
SELECT a.column_name AS column_a, b.column_name AS column_b, correlation
FROM inputs a JOIN inputs b ON a.ordinal < b.ordinal LEFT JOIN found ON first = a.ordinal AND second = b.ordinal
