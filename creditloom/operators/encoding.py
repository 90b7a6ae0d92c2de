"""Category indexing, one-hot encoding and feature vector assembly.

Each column's categories are indexed from 0 by descending frequency in the training data, with ties broken by
code point. With k categories, unseen values get index k and an all-zero one-hot block. A feature vector
contains the one-hot block of each categorical column in table order, followed by the unscaled numeric values.

Every category gets a feature position, but high-cardinality (wide) vocabularies stay in Spark (see `lookups`),
so neither driver memory nor query plan size grows with them.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from creditloom.functions.arrays import to_matrix
from creditloom.functions.cleaning import typed_array_sql, filled_number, quoted
from creditloom.functions.constants import constant_array, lookup_literal
from creditloom.operators.cells import melt_categorical, column_name
from creditloom.operators.lookups import MAX_COLUMNS, CategoryLookup, store_entries
from creditloom.operators.profile import schema_report
from creditloom.operators.roles import ColumnRoles
from creditloom.operators.running import with_row_index
from creditloom.session import reliable_checkpoint, collect_at_most, create_local_df
from creditloom.sources.tables import replace_parquet

INPUTS = "inputs"
FEATURES = "features"


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding: the numeric column names and the category `indexes` of the categorical columns."""

    numeric: Sequence[str]
    indexes: CategoryLookup = CategoryLookup()

    @property
    def categorical(self) -> list[str]:
        """The categorical column names, in feature vector order."""
        return list(self.indexes.sizes)

    @property
    def columns(self) -> list[str]:
        """All encoded column names, categorical columns first."""
        return [*self.categorical, *self.numeric]

    @property
    def sizes(self) -> list[int]:
        """The cardinality of each categorical column."""
        return list(self.indexes.sizes.values())

    @property
    def starts(self) -> dict[str, int]:
        """The start offset of each column in the feature vector."""
        return dict(
            zip(
                self.columns,
                accumulate([0, *self.sizes, *[1] * len(self.numeric)]),
                strict=False,
            )
        )

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.sizes) + len(self.numeric)

    def prepared(self, df: DataFrame, key: str) -> DataFrame:
        """Join the category indexes of wide columns onto `df`, as required by `index` and `inputs`."""
        return self.indexes.prepared(df, key)

    def index(self, name: str) -> Column:
        """Return the category index of column `name` as a double."""
        return self.indexes.value(name, self.indexes.sizes.get(name, 0))

    def inputs(self) -> Column:
        """Build the compact `inputs` array, with one category index or numeric value for each of `columns`."""
        indexes = F.array(*map(self.index, self.categorical)).cast("array<double>")
        return F.concat(
            indexes, F.expr(typed_array_sql(map(filled_number, self.numeric), "DOUBLE"))
        ).alias(INPUTS)

    def compact(
        self, df: DataFrame, key: str, passthrough_cols: Sequence[Column | str]
    ) -> DataFrame:
        """Select `passthrough_cols` and the compact `inputs` array."""
        return self.prepared(df, key).select(*passthrough_cols, self.inputs())

    def with_dense(self, df: DataFrame) -> DataFrame:
        """Replace the `inputs` column with `features`, a dense feature vector stored as an array of doubles."""
        segments = []
        for position, size in enumerate(self.sizes):
            index = f"int({INPUTS}[{position}])"
            lengths = index, f"int({index} < {size})", f"{size - 1} - {index}"
            segments += [
                f"array_repeat({value}D, {length})"
                for value, length in zip((0, 1, 0), lengths, strict=True)
            ]
        numeric_sql = f"slice({INPUTS}, {len(self.sizes) + 1}, {len(self.numeric)})"
        return df.withColumn(
            FEATURES, F.expr(f"concat({', '.join([*segments, numeric_sql])})")
        ).drop(INPUTS)

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Replace the `inputs` column with `features`, a sparse MLlib vector of the non-zero entries.

        MLlib's VectorAssembler would list every feature in the column metadata; this stores only the vector size.
        """
        sizes = self.sizes
        starts = np.array(list(self.starts.values()), np.int64)
        width = self.width

        def assemble_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                vectors = _to_sparse_vectors(
                    to_matrix(batch[INPUTS]), sizes, starts, width
                )
                yield batch.drop_columns(INPUTS).append_column(FEATURES, vectors)

        features_field = StructField(
            FEATURES,
            VectorUDT(),
            metadata={"ml_attr": {"num_attrs": width}} if width else {},
        )
        return df.mapInArrow(
            assemble_vectors, StructType([*df.drop(INPUTS).schema, features_field])
        )

    def categories_at(
        self, pairs: Collection[tuple[str, int]]
    ) -> dict[tuple[str, int], str]:
        """Look up the category for each (column, index) pair. No other stored categories are collected."""
        return {
            (name, int(index)): category
            for name, category, index in self._entries(pairs, "value", "bigint")
        }

    def indexes_of(
        self, pairs: Collection[tuple[str, str]]
    ) -> dict[tuple[str, str], int]:
        """Look up the index for each (column, category) pair, omitting unseen categories."""
        return {
            (name, category): int(index)
            for name, category, index in self._entries(pairs, "category", "string")
        }

    def by_category(self, vector: np.ndarray) -> CategoryLookup:
        """Map each category to the value at its feature position in `vector`, using a join for wide columns."""
        starts, lookup = self.starts, self.indexes
        inline = {
            n: {cat: float(vector[starts[n] + int(i)]) for cat, i in m.items()}
            for n, m in lookup.inline.items()
        }
        if not lookup.wide:
            return replace(lookup, inline=inline)
        vector_table = pa.table(
            {
                "feature_position": np.arange(len(vector), dtype=np.int32),
                "value": vector,
            }
        )
        positions_df = lookup.stored.select(
            "column_name", "category", "rank", self._position()
        )
        joined_df = positions_df.join(
            lookup.stored.sparkSession.createDataFrame(vector_table), "feature_position"
        )
        return replace(
            lookup,
            inline=inline,
            stored=store_entries(joined_df.drop("feature_position")),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with `feature_position`, `column_name` and `category`."""
        one_hot_df = self.indexes.entries(spark).select(
            self._position(), "column_name", "category"
        )
        numeric_rows = [
            (position, name, None)
            for position, name in enumerate(self.numeric, sum(self.sizes))
        ]
        return one_hot_df.union(
            create_local_df(spark, numeric_rows, one_hot_df.schema).coalesce(1)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Encoding:
        """Rebuild an encoding from the output of `to_table`."""
        column_stats_df = table.groupBy("column_name").agg(
            F.min("feature_position"), F.count("category")
        )
        layout = sorted(
            collect_at_most(column_stats_df, MAX_COLUMNS, "the column list"),
            key=lambda row: row[1],
        )
        starts = {name: start for name, start, n_categories in layout if n_categories}
        index = F.col("feature_position") - lookup_literal(
            F.col("column_name"), starts, 0
        )
        entries = table.select(
            "column_name",
            "category",
            index.alias("value"),
            index.cast("bigint").alias("rank"),
        )
        numeric = [name for name, _, n_categories in layout if not n_categories]
        return cls(
            numeric, CategoryLookup.of(entries.dropna(subset="category")).only(starts)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the encoding to `path` as Parquet, overwriting any existing one."""
        replace_parquet(self.to_table(spark), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Load an encoding written by `save`."""
        return cls.from_table(spark.read.parquet(path))

    def _position(self) -> Column:
        return (
            (lookup_literal(F.col("column_name"), self.starts, 0) + F.col("value"))
            .cast("int")
            .alias("feature_position")
        )

    def _entries(
        self, pairs: Collection[tuple], match_col: str, data_type: str
    ) -> list[tuple[str, str, float]]:
        """Return all inline entries of the columns in `pairs`, plus stored entries matching on column and `match_col`."""
        lookup = self.indexes
        entries = [
            (name, *entry)
            for name in dict(pairs)
            for entry in lookup.inline.get(name, {}).items()
        ]
        inline_pairs = {
            (name, category if match_col == "category" else index)
            for name, category, index in entries
        }
        if missing := {pair for pair in pairs if pair[0] in lookup.wide} - inline_pairs:
            keys_df = create_local_df(
                lookup.stored.sparkSession,
                missing,
                f"column_name string, {match_col} {data_type}",
            )
            matched_df = lookup.stored.join(keys_df, ["column_name", match_col], "semi")
            entries += matched_df.select("column_name", "category", "value").collect()
        return entries


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per column (`position`) and category (`value`) in a single scan."""
    return (
        melt_categorical(df, columns)
        .groupBy("position", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def fit_encoding(train_df: DataFrame, roles: ColumnRoles) -> Encoding:
    """Fit an encoding in a single scan, assigning a feature position to every category."""
    if not roles.categorical:
        return Encoding(roles.numeric)
    counts = category_counts(train_df, roles.categorical).select(
        column_name(roles.categorical), "value", "n_rows"
    )
    entries = counts.selectExpr(
        "column_name", "value AS category", "double(n_rows) AS value", "-n_rows AS rank"
    )
    return Encoding(
        roles.numeric,
        CategoryLookup.of(reliable_checkpoint(entries))
        .only(roles.categorical)
        .numbered(),
    )


def count_model_inputs(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Report each column's type, role and number of model inputs after encoding."""
    sizes = (
        category_counts(df, roles.categorical)
        .groupBy("position")
        .agg(F.count("*").alias("n_categories"))
    )
    role = constant_array([roles.role(name) for name in df.columns], "string")[
        F.col("ordinal") - 1
    ]
    return (
        schema_report(df)
        .join(
            F.broadcast(sizes.select(column_name(roles.categorical), "n_categories")),
            "column_name",
            "left",
        )
        .withColumn("role", role)
        .withColumn(
            "n_inputs", F.expr("IF(role = 'numeric', 1L, coalesce(n_categories, 0L))")
        )
        .drop("nullable", "n_categories")
    )


def vocabulary(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return every category with its row count, index and feature position, with no limit on cardinality."""
    counts = reliable_checkpoint(category_counts(train_df, columns))
    sizes = dict(counts.groupBy("position").count().collect())
    offsets = constant_array(
        accumulate(
            (sizes.get(position, 0) for position in range(len(columns))), initial=0
        ),
        "int",
    )
    index = F.col("place").cast("int")
    return with_row_index(counts, ["position"], [F.desc("n_rows"), "value"]).select(
        column_name(columns),
        F.col("value").alias("category"),
        "n_rows",
        index.alias("category_index"),
        (offsets[F.col("position")] + index).alias("feature_position"),
    )


def index_categories(
    df: DataFrame, train_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return the key of `df` and `<column>_indexed` for each categorical column, using indexes fitted on `train_df`."""
    encoding = fit_encoding(train_df, roles)

    def build_index_column(name: str) -> Column:
        ml_attr = {
            "type": "nominal",
            "num_vals": encoding.indexes.sizes.get(name, 0) + 1,
        }
        return (
            encoding.index(name)
            .cast("int")
            .alias(f"{name}_indexed", metadata={"ml_attr": ml_attr})
        )

    return encoding.prepared(df, roles.key).select(
        roles.key, *map(build_index_column, roles.categorical)
    )


def one_hot_positions(indexed_df: DataFrame, key: str) -> DataFrame:
    """One-hot encode the output of `index_categories` in sparse form: the vector size and the non-zero positions."""
    fields = [field for field in indexed_df.schema if field.name != key]
    sizes = [field.metadata["ml_attr"]["num_vals"] - 1 for field in fields]
    blocks = zip(
        (quoted(field.name) for field in fields),
        sizes,
        accumulate(sizes, initial=0),
        strict=False,
    )
    positions = typed_array_sql(
        (
            f"IF({index} < {size}, {offset} + {index}, -1)"
            for index, size, offset in blocks
        ),
        "INT",
    )
    sparse_df = indexed_df.selectExpr(
        quoted(key),
        f"{sum(sizes)} AS n_slots",
        f"array_remove({positions}, -1) AS hot_positions",
    )
    return sparse_df.withColumn("n_unseen", len(fields) - F.size("hot_positions"))


def _to_sparse_vectors(
    inputs: np.ndarray, sizes: Sequence[int], starts: np.ndarray, width: int
) -> pa.StructArray:
    """Convert compact input rows to sparse vectors in Spark's VectorUDT storage format."""
    indexes = inputs[:, : len(sizes)].astype(np.int64)
    values = np.hstack([indexes < sizes, inputs[:, len(sizes) :]])
    positions = np.tile(starts, (len(inputs), 1))
    positions[:, : len(sizes)] += indexes
    nonzero = values != 0
    offsets = np.append(0, nonzero.sum(axis=1).cumsum()).astype(np.int32)
    lists = (
        pa.ListArray.from_arrays(offsets, items)
        for items in (positions[nonzero].astype(np.int32), values[nonzero])
    )
    arrays = [
        pa.array(np.zeros(len(inputs), np.int8)),
        pa.array(np.full(len(inputs), width, np.int32)),
        *lists,
    ]
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    return pa.StructArray.from_arrays(
        [arr.cast(f.type) for arr, f in zip(arrays, fields, strict=True)], fields=fields
    )
