"""Compare partial dependence with a reference that scores every modified row by traversing the trees."""

import math

import numpy as np
import pytest

from creditloom.models.dependence import partial_dependence
from creditloom.models.trees import Node, TreeEnsemble
from creditloom.operators.preparation import fill_missing
from creditloom.operators.roles import ColumnRoles
from creditloom.plans import scoring
from creditloom.plans.inputs import load_tree_ensemble, load_unlabelled
from tests.support import collect_tuples


def reference_partial_dependence(model, df, roles):
    rows = [row.asDict() for row in fill_missing(df, roles).collect()]
    nodes = {node[:2]: node for node in model.nodes}
    roots = [node for node in model.nodes if node.node_no == 1]

    def predict_tree(node, row):
        if node.column_name is None or node.split_value is None:
            return node.node_value
        value = row[node.column_name] if node.column_name in roles.features else 0
        value = (
            (value or "unknown") == node.category if isinstance(value, str) else value
        )
        child = nodes.get(
            (node.tree_no, 2 * node.node_no + (not value < node.split_value))
        )
        return node.node_value if child is None else predict_tree(child, row)

    def predict_proba(overrides):
        totals = np.array(
            [
                sum(predict_tree(root, row) for root in roots)
                for row in (row | overrides for row in rows)
            ]
        )
        return totals / len(roots) if model.averaged else 1 / (1 + np.exp(-totals))

    base_positive = predict_proba({}) > 0.5
    results = []
    for name in roles.features:
        split_nodes = [
            node
            for node in model.nodes
            if node.column_name == name and node.split_value is not None
        ]
        sorted_values = sorted(row[name] for row in rows)
        deciles = [
            sorted_values[math.ceil(k * len(rows) / 10) - 1]
            for k in range(1, 10)
            if split_nodes
        ]
        categories = sorted({node.category for node in split_nodes} - {None})
        for point_no, point in enumerate(
            categories if name in roles.categorical else deciles, 1
        ):
            p = predict_proba({name: point})
            point_fields = (point, None) if name in roles.categorical else (None, point)
            results.append(
                (
                    name,
                    point_no,
                    *point_fields,
                    p.mean(),
                    (p[~base_positive] > 0.5).sum(),
                    (p[base_positive] <= 0.5).sum(),
                )
            )
    return list(map(pytest.approx, sorted(results)))


@pytest.mark.parametrize("name", ["boosted", "forest"])
def test_matches_reference_on_edge_case_trees_and_rows(spark, awkward_root, name):
    (unlabelled_df, roles), stored_model = load_unlabelled(
        spark, awkward_root
    ), load_tree_ensemble(spark, awkward_root, name)
    model = TreeEnsemble(
        [node for node in stored_model.nodes if node.tree_no < 12],
        stored_model.averaged,
    )
    df = unlabelled_df.where("sk_id_curr % 3 = 0")
    assert collect_tuples(
        partial_dependence(model, df, roles)
    ) == reference_partial_dependence(model, df, roles)


def test_counts_flipped_predictions_with_empty_category_and_zero_margin(spark):
    stumps = [
        ("x", None, 2.0, -1e3 / 3, 0.1),
        ("kind", "", 0.5, 0.0, 9.0),
        ("kind", "unknown", 0.5, -0.1, 0.7),
    ]
    nodes = [
        node
        for tree, (*split, left, right) in enumerate(stumps)
        for node in (
            Node(tree, 1, *split, 0.0),
            Node(tree, 2, *[None] * 3, left),
            Node(tree, 3, *[None] * 3, right),
        )
    ]
    df = spark.createDataFrame(
        [(1, None, "a"), (2, 5.0, "a"), (3, 5.0, None)],
        "sk_id_curr int, x double, kind string",
    )
    model = TreeEnsemble(nodes)
    roles = ColumnRoles.of(df.schema)
    actual = collect_tuples(partial_dependence(model, df, roles))
    assert actual == reference_partial_dependence(model, df, roles)
    assert [row[-2:] for row in actual] == [(1, 0)] * 2 + [(0, 1)] * 3 + [(0, 0)] * 6


def test_empty_table_returns_no_grid_points(spark, empty_root):
    assert scoring.partial_dependence(spark, empty_root).count() == 0
