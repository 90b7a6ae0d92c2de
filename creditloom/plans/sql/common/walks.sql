-- Every step of every new application through the trees in `nodes`, and where each walk ends.
steps AS (
    SELECT sk_id_curr AS id, model_name, tree_no, node_no, node_value, NULL::VARCHAR AS credited, 0::DOUBLE AS move
    FROM application_test, nodes WHERE node_no = 1
    UNION ALL
    SELECT s.id, s.model_name, s.tree_no, child.node_no, child.node_value, parent.column_name,
           child.node_value - parent.node_value
    FROM steps s
    JOIN nodes parent USING (model_name, tree_no, node_no)
    LEFT JOIN test_cells c ON c.id = s.id AND c.column_name = parent.column_name
    JOIN nodes child ON child.model_name = s.model_name AND child.tree_no = s.tree_no AND child.node_no = 2 * s.node_no
        + (coalesce(IF(is_text, (c.category = parent.category)::INT, filled), 0) >= parent.split_value)::INT
    WHERE parent.column_name IS NOT NULL
),
outputs AS (SELECT id, model_name, tree_no, arg_max(node_value, node_no) AS output FROM steps GROUP BY ALL),
tree_scores AS (
    SELECT id, model_name, IF(model_name = 'forest', avg(output), 1 / (1 + exp(-sum(output)))) AS score,
           count(*) FILTER (output > 0.5) AS n_votes
    FROM outputs GROUP BY id, model_name
)
