-- Fifty equal bins for each numeric column that has a value, and the rows in them.
spans AS (
    SELECT column_name, IF(min(finite) = max(finite), 0.5, 0) AS pad, min(finite) - pad AS low,
           max(finite) + pad AS high
    FROM cells WHERE data_type IN ('bigint', 'double') AND finite IS NOT NULL GROUP BY column_name
),
edges AS (
    SELECT column_name, i::INT AS bin_no, low + i * ((high - low) / 50) AS lower_edge,
           IF(i = 49, high, low + (i + 1) * ((high - low) / 50)) AS upper_edge
    FROM spans, range(50) AS numbers(i)
),
bins AS (
    SELECT e.*, count(c.id) AS n_rows, count(*) FILTER (c.label = 1) AS n_default
    FROM edges e
    LEFT JOIN cells c ON c.column_name = e.column_name AND c.finite >= lower_edge
        AND (c.finite < upper_edge OR bin_no = 49)
    GROUP BY ALL
)
