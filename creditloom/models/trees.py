"""Storage and scoring of tree ensembles represented as a node table.

Traversal starts at node 1 and moves from node n to 2n if the input is below `split_value`, else to 2n + 1.
It stops at a node with no split, or when that child is missing. For a categorical column the input is 1 if
the value equals the node's `category` and 0 otherwise. For a column that is not a feature it is always 0.

Thousands of splits are too many for one generated method, which the JVM would interpret rather than JIT-compile.
So Spark only projects the inputs that the trees use, and NumPy advances a whole Arrow batch one level at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.arrays import to_matrix
from creditloom.functions.scores import DEFAULT_THRESHOLD, sigmoid
from creditloom.operators.cells import column_name
from creditloom.operators.encoding import INPUTS, Encoding
from creditloom.operators.lookups import CategoryLookup
from creditloom.operators.roles import ColumnRoles
from creditloom.session import collect_at_most, create_local_df
from creditloom.sources.tables import replace_parquet

NODE_SCHEMA = "tree_no bigint, node_no bigint, column_name string, category string, split_value double, node_value double"
MAX_NODES = 1_000_000


class Node(NamedTuple):
    """One row of the node table. `node_value` is the tree's output if traversal stops at this node."""

    tree_no: int
    node_no: int
    column_name: str | None
    category: str | None
    split_value: float | None
    node_value: float


@dataclass(frozen=True)
class TreeEnsemble:
    """Boosted trees whose outputs sum to a margin or, if `averaged`, a forest whose probabilities are averaged."""

    nodes: Sequence[Node]
    averaged: bool = False

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, averaged: bool = False, max_nodes: int = MAX_NODES
    ) -> TreeEnsemble:
        """Build an ensemble from a DataFrame with the columns of `Node`."""
        rows = collect_at_most(
            nodes_df.select(*Node._fields), max_nodes, "the ensemble"
        )
        return cls(
            sorted((Node(*row) for row in rows), key=lambda node: node[:2]), averaged
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per node, in the format that `from_table` reads."""
        return create_local_df(spark, self.nodes, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble as Parquet, overwriting any existing data at `path`."""
        nodes_df = self.to_table(spark).withColumn("averaged", F.lit(self.averaged))
        replace_parquet(nodes_df.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeEnsemble:
        """Load an ensemble written by `save`."""
        nodes_df = spark.read.parquet(path)
        return cls.from_table(nodes_df, nodes_df.first().averaged)

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return sum(node.node_no == 1 for node in self.nodes)

    def with_outputs(
        self, df: DataFrame, roles: ColumnRoles, output_col: str = "outputs"
    ) -> DataFrame:
        """Add a struct column with `total` (the sum of the tree outputs) and `votes` (the count of outputs above 0.5)."""
        encoding = self.encoding(roles)
        traverser = self.walker(encoding)

        def aggregate_outputs(inputs: pa.Array) -> pa.Array:
            total = np.zeros(len(inputs))
            votes = np.zeros(len(inputs), np.int32)
            for path in traverser.paths(to_matrix(inputs)):
                output = traverser.value.take(path[-1])
                total += output
                votes += output > DEFAULT_THRESHOLD
            return pa.StructArray.from_arrays([total, votes], ["total", "votes"])

        outputs = F.arrow_udf(aggregate_outputs, "total double, votes int")(
            encoding.inputs()
        )
        return (
            encoding.prepared(df, roles.key)
            .withColumn(output_col, outputs)
            .drop(*encoding.indexes.joined_columns)
        )

    def probability(self, outputs: Column) -> Column:
        """Convert the `outputs` struct to a probability."""
        return (
            F.try_divide(outputs["total"], F.lit(self.n_trees))
            if self.averaged
            else sigmoid(outputs["total"])
        )

    def with_probability(
        self, df: DataFrame, roles: ColumnRoles, output_col: str = "probability"
    ) -> DataFrame:
        """Add a column with each row's probability of default."""
        return self.with_outputs(df, roles, output_col).withColumn(
            output_col, self.probability(F.col(output_col))
        )

    def contributions(self, df: DataFrame, roles: ColumnRoles) -> DataFrame:
        """For each row and split feature, return the number of splits traversed and their contribution to the total.

        A row's contributions plus the values of all root nodes sum to its total output.
        """
        encoding = self.encoding(roles)
        traverser = self.walker(encoding)
        feature_names = sorted({node.column_name for node in self.nodes} - {None})
        feature_indexes = {name: index for index, name in enumerate(feature_names)}
        node_features = np.array(
            [feature_indexes.get(node.column_name, 0) for node in self.nodes], np.intp
        )
        key, width = roles.key, max(len(feature_names), 1)

        def compute_contributions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_offsets = np.arange(len(batch)) * width
                step_counts = np.zeros(len(batch) * width, np.int32)
                contribs = np.zeros(len(batch) * width)
                for path in traverser.paths(to_matrix(batch[INPUTS])):
                    for parent, child in zip(path, path[1:], strict=False):
                        flat_indexes = row_offsets + node_features.take(parent)
                        np.add.at(
                            step_counts,
                            flat_indexes,
                            (child != parent).astype(np.int32),
                        )
                        np.add.at(
                            contribs,
                            flat_indexes,
                            traverser.value.take(child) - traverser.value.take(parent),
                        )
                nonzero = np.flatnonzero(step_counts)
                columns = [
                    batch[key].take(nonzero // width),
                    (nonzero % width).astype(np.int32),
                    step_counts[nonzero],
                    contribs[nonzero],
                ]
                yield pa.record_batch(
                    columns, [key, "position", "n_steps", "contribution"]
                )

        schema = f"`{key}` {df.schema[key].dataType.simpleString()}, position int, n_steps int, contribution double"
        contributions_df = encoding.compact(df, key, [key]).mapInArrow(
            compute_contributions, schema
        )
        return contributions_df.select(
            key, column_name(feature_names), "n_steps", "contribution"
        )

    def encoding(self, roles: ColumnRoles) -> Encoding:
        """Build an encoding of only the numeric features and categories that the trees split on."""
        split_features: dict[str | None, dict[str, int]] = {
            node.column_name: {} for node in self.nodes
        }
        for node in self.nodes:
            if node.category is not None:
                split_features[node.column_name].setdefault(
                    node.category, len(split_features[node.column_name])
                )
        indexes = CategoryLookup.of_mapping(
            {
                name: split_features[name]
                for name in roles.categorical
                if split_features.get(name)
            }
        )
        return Encoding(
            [name for name in roles.numeric if name in split_features], indexes
        )

    def walker(self, encoding: Encoding) -> TreeTraverser:
        """Build a traverser over the inputs of `encoding`. Features and categories missing from it are treated as 0."""
        slots = {name: slot for slot, name in enumerate(encoding.columns)}
        category_indexes = encoding.indexes_of(
            {node[2:4] for node in self.nodes if node.category is not None}
        )
        numeric_features = set(encoding.numeric)
        node_indexes = {
            node[:2]: node_index for node_index, node in enumerate(self.nodes)
        }

        def encode_split(node_index: int, node: Node) -> tuple[float, ...]:
            if node.column_name is None or node.split_value is None:
                return 0, 0, 0, node_index, node_index
            left, right = (
                node_indexes.get((node.tree_no, 2 * node.node_no + side), node_index)
                for side in (0, 1)
            )
            if node.column_name in numeric_features:
                lower_bound = (
                    -math.inf if math.isnan(node.split_value) else node.split_value
                )
                return slots[node.column_name], lower_bound, math.inf, left, right
            child_if_0, child_if_1 = (
                left if indicator < node.split_value else right for indicator in (0, 1)
            )
            index = category_indexes.get((node.column_name, node.category))
            return (
                (0, 0, 0, child_if_0, child_if_0)
                if index is None
                else (slots[node.column_name], index, index, child_if_0, child_if_1)
            )

        depths: dict[int, int] = {}
        for node in self.nodes:
            depths[node.tree_no] = max(
                depths.get(node.tree_no, 0), node.node_no.bit_length() - 1
            )
        splits = np.array(
            [
                encode_split(node_index, node)
                for node_index, node in enumerate(self.nodes)
            ],
            float,
        ).reshape(-1, 5)
        return TreeTraverser(
            roots=[
                (node_index, depths[node.tree_no])
                for node_index, node in enumerate(self.nodes)
                if node.node_no == 1
            ],
            slot=splits[:, 0].astype(np.intp),
            low=splits[:, 1].copy(),
            high=splits[:, 2].copy(),
            successors=splits[:, 3:].astype(np.intp).ravel(),
            value=np.array([node.node_value for node in self.nodes], float),
        )


class TreeTraverser(NamedTuple):
    """Trees flattened into per-node arrays for vectorized traversal.

    A row moves to a node's second successor if its input at `slot` is within [`low`, `high`], else to
    the first. A leaf is its own successor. `roots` holds each tree's root index and depth.
    """

    roots: Sequence[tuple[int, int]]
    slot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    successors: np.ndarray
    value: np.ndarray

    def paths(self, inputs: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the decision paths of each tree: the node index of every row of `inputs` at every depth."""
        n_rows, width = inputs.shape
        column_major = inputs.T.ravel() if width else np.zeros(n_rows)
        row_indexes = np.arange(n_rows)
        column_offsets = self.slot * n_rows
        for root, depth in self.roots:
            path = [np.full(n_rows, root)]
            for _ in range(depth):
                node = path[-1]
                path.append(
                    self.step(
                        node, column_major.take(column_offsets.take(node) + row_indexes)
                    )
                )
            yield path

    def step(self, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Return each row's next node, given its current `node` and the `value` of that node's split feature."""
        in_range = (value >= self.low.take(node)) & (value <= self.high.take(node))
        return self.successors.take(2 * node + in_range)

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the index of the terminal node that each row reaches in the first tree."""
        return next(self.paths(inputs))[-1]

    def total(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of the tree outputs for each row."""
        return sum(
            (self.value.take(path[-1]) for path in self.paths(inputs)),
            np.zeros(len(inputs)),
        )
