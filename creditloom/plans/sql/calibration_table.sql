WITH $train_cells,
margins AS (
    SELECT id, label,
           $intercept
           + coalesce(sum(weight * IF(data_type = 'string', (c.category = w.category)::INT, filled)), 0) AS margin
    FROM cells c LEFT JOIN model_weights w USING (column_name) WHERE is_feature GROUP BY id, label
),
scored AS (SELECT id, label, 1 / (1 + exp(-margin)) AS probability FROM margins)
SELECT band::INT AS band, count(id) AS n_rows, count(*) FILTER (label = 1) AS n_default,
       avg(probability) AS mean_probability,
       avg(label) AS default_rate, avg(pow(probability - label, 2)) AS brier
FROM range(10) AS bands(band) LEFT JOIN scored ON band = least(floor(10 * probability), 9) GROUP BY band
