"""Logistic models, stored as a table of weights and scored with a single Spark expression.

Weights of high-cardinality columns stay in a table and are joined, for both margins and contributions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.cleaning import filled_number, finite_or_zero, number_literal
from creditloom.functions.scores import sigmoid
from creditloom.operators.encoding import Encoding
from creditloom.operators.lookups import ENTRY_SCHEMA, MAX_COLUMNS, CategoryLookup
from creditloom.operators.roles import ColumnRoles
from creditloom.session import reliable_checkpoint, collect_at_most, create_local_df
from creditloom.sources.tables import replace_parquet

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """One weight per term: `numbers` for numeric columns and the intercept, `categories` for categorical columns.

    Terms whose column is missing from the scored table, or whose category never occurs, contribute nothing.
    Models fitted by this package set `finite_inputs`, which treats infinite values as missing, as in training.
    """

    numbers: Mapping[str, float]
    categories: CategoryLookup = CategoryLookup()
    finite_inputs: bool = False

    @classmethod
    def of(cls, encoding: Encoding, weights: Sequence[float]) -> LinearModel:
        """Build a model from weights aligned with the feature vectors of `encoding`; the last is the intercept."""
        vector = np.asarray(weights, float)
        numeric_weights = zip(
            [*encoding.numeric, INTERCEPT],
            vector[sum(encoding.sizes) :].tolist(),
            strict=True,
        )
        return cls(
            dict(numeric_weights), encoding.by_category(vector), finite_inputs=True
        )

    @classmethod
    def of_terms(cls, weights: Mapping[tuple[str, str | None], float]) -> LinearModel:
        """Build a model from weights keyed by (column, category), where the category is None for numeric terms."""
        category_weights: dict[str, dict[str, float]] = {}
        for (name, category), weight in weights.items():
            if category is not None:
                category_weights.setdefault(name, {})[category] = weight
        numeric_weights = {
            name: weight
            for (name, category), weight in weights.items()
            if category is None
        }
        return cls(numeric_weights, CategoryLookup.of_mapping(category_weights))

    @classmethod
    def from_table(cls, df: DataFrame) -> LinearModel:
        """Build a model from the columns `term_id`, `column_name`, `category` and `weight`. Duplicate terms are summed.

        The first terms of a high-cardinality column are assumed to be its frequent categories, as in a saved model.
        """
        by_term = df.groupBy("column_name", "category")
        terms_df = reliable_checkpoint(
            by_term.agg(
                F.sum("weight").alias("value"),
                F.min("term_id").cast("bigint").alias("rank"),
            )
        )
        numeric_df = terms_df.where(F.isnull("category")).select("column_name", "value")
        categories = CategoryLookup.of(terms_df.dropna(subset="category"))
        return cls(
            dict(sorted(collect_at_most(numeric_df, MAX_COLUMNS, "the column list"))),
            categories,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, in the `from_table` schema. IDs increase with category rank and may have gaps."""
        rows = [
            (name, None, weight, 0)
            for name, weight in {INTERCEPT: 0.0, **self.numbers}.items()
        ]
        terms_df = (
            create_local_df(spark, rows, ENTRY_SCHEMA)
            .coalesce(1)
            .unionByName(self.categories.entries(spark))
        )
        sorted_df = terms_df.sort("rank", "column_name", "category")
        term_id = F.monotonically_increasing_id() + 1
        return sorted_df.select(
            term_id.alias("term_id"),
            "column_name",
            "category",
            F.col("value").alias("weight"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to `path` as Parquet, overwriting any existing model."""
        replace_parquet(
            self.to_table(spark).withColumn("finite_inputs", F.lit(self.finite_inputs)),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by `save`."""
        df = spark.read.parquet(path)
        return replace(cls.from_table(df), finite_inputs=df.first().finite_inputs)

    @property
    def intercept(self) -> float:
        """The margin of a row whose inputs are all 0."""
        return self._weight_of_number(INTERCEPT)

    def as_vector(self, roles: ColumnRoles) -> tuple[Encoding, np.ndarray]:
        """Return an encoding of all terms that apply to `roles`, and the matching weight vector accepted by `of`."""
        lookup = self.categories.only(roles.categorical)
        encoding = Encoding(self._with_terms(roles.numeric), lookup.numbered())
        category_weights = []
        for name in encoding.categorical:
            if name in lookup.wide:
                sorted_df = lookup.only([name]).stored.sort("rank", "category")
                category_weights.append(
                    sorted_df.select("value").toArrow()["value"].to_numpy()
                )
            else:
                category_weights.append(list(lookup.inline[name].values()))
        return encoding, np.concatenate(
            [
                *category_weights,
                list(map(self._weight_of_number, [*encoding.numeric, INTERCEPT])),
            ]
        )

    def contributions(
        self, df: DataFrame, roles: ColumnRoles
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return `df` joined with the high-cardinality weights, and each model feature's contribution to the margin."""
        lookup = self.categories.only(roles.categorical)
        categorical_terms = {
            name: lookup.value(name, 0.0)
            for name in self._with_terms(roles.categorical)
        }
        numeric_terms = {
            name: F.expr(product) for name, product in self._products(roles).items()
        }
        return lookup.prepared(df, roles.key), categorical_terms | numeric_terms

    def with_margin(
        self, df: DataFrame, roles: ColumnRoles, output_col: str = "margin"
    ) -> DataFrame:
        """Add each row's log odds of default, or 0 where infinite contributions of opposite sign produce NaN."""
        lookup = self.categories.only(roles.categorical)
        numeric_margin = F.lit(self.intercept) + F.expr(
            _balanced_sum_sql(list(self._products(roles).values()))
        )
        margin = sum(
            (lookup.value(column, 0.0) for column in lookup.sizes), numeric_margin
        )
        return (
            lookup.prepared(df, roles.key)
            .withColumn(output_col, F.nanvl(margin, F.lit(0.0)))
            .drop(*lookup.joined_columns)
        )

    def with_probability(
        self, df: DataFrame, roles: ColumnRoles, output_col: str = "probability"
    ) -> DataFrame:
        """Add each row's probability of default."""
        return self.with_margin(df, roles, output_col).withColumn(
            output_col, sigmoid(F.col(output_col))
        )

    def _with_terms(self, columns: Sequence[str]) -> list[str]:
        return [
            name
            for name in columns
            if name in self.numbers or name in self.categories.sizes
        ]

    def _weight_of_number(self, name: str) -> float:
        """Sum the weights of all terms of a numeric column, since its value multiplies each regardless of category."""
        return float(self.numbers.get(name, 0.0) + self.categories.total(name))

    def _products(self, roles: ColumnRoles) -> dict[str, str]:
        """Return a SQL expression for each numeric feature's contribution."""
        fill_missing = finite_or_zero if self.finite_inputs else filled_number
        weights = {
            name: self._weight_of_number(name)
            for name in self._with_terms(roles.numeric)
        }
        return {
            name: f"{number_literal(w)} * {fill_missing(name)}" if w else "0D"
            for name, w in weights.items()
        }


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, which stays shallow enough for Catalyst with any number of terms."""
    if len(terms) <= 1:
        return terms[0] if terms else "0D"
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
    )
