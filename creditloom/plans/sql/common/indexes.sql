-- The index of each category of each new application, under the vocabulary of all past ones.
vocabulary AS (
    SELECT column_name, category,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS index
    FROM cells WHERE data_type = 'string' GROUP BY column_name, category
),
blocks AS (
    SELECT column_name, count(category) AS size, sum(count(category)) OVER (ORDER BY ordinal) - count(category) AS start
    FROM columns LEFT JOIN vocabulary USING (column_name) WHERE data_type = 'string' GROUP BY column_name, ordinal
),
indexes AS (
    SELECT id, column_name, size, start, coalesce(index, size)::INT AS index
    FROM test_cells JOIN blocks USING (column_name) LEFT JOIN vocabulary USING (column_name, category)
)
