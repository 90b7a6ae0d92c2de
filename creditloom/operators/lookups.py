"""Category-to-value lookups for string columns of any cardinality.

Low-cardinality columns are looked up in an inline expression, without a shuffle. High-cardinality (*wide*) columns
are joined against a stored table. Only their most frequent categories are also kept in memory; rows with one of
these hot keys use their row id as the join key instead, which prevents data skew.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.cleaning import filled_category, quoted
from creditloom.functions.constants import lookup_literal, select_tables_to_join
from creditloom.operators.running import with_row_index
from creditloom.session import collect_at_most, create_local_df, new_scratch_dir
from creditloom.sources.tables import write_table

# Within a column, a lower `rank` means a more frequent category.
ENTRY_SCHEMA = "column_name string, category string, value double, rank bigint"

# A wide column keeps its top FREQUENT_KEYS categories in memory, except those longer than FREQUENT_BYTES.
FREQUENT_KEYS, FREQUENT_BYTES = 1000, 1024

MAX_COLUMNS = 100_000


@dataclass(frozen=True)
class CategoryLookup:
    """Per-column category lookups, with cardinalities in `sizes` and in-memory entries in `inline`, in rank order.

    `stored` contains all entries of the `wide` columns. It is written to shared storage, so it survives executor loss.
    """

    sizes: Mapping[str, int] = field(default_factory=dict)
    inline: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    wide: Sequence[str] = field(default_factory=list)
    stored: DataFrame | None = None

    @classmethod
    def of(cls, entries: DataFrame) -> CategoryLookup:
        """Build a lookup from one `ENTRY_SCHEMA` row per category. Reads `entries` twice, first to compute sizes."""
        stats_df = entries.groupBy("column_name").agg(
            F.count("*"), F.sum(F.octet_length("category"))
        )
        size_stats = {
            name: size
            for name, *size in sorted(
                collect_at_most(stats_df, MAX_COLUMNS, "the column list")
            )
        }
        sizes = {name: count for name, (count, _) in size_stats.items()}
        wide = select_tables_to_join(size_stats)
        is_wide = F.col("column_name").isin(wide)
        return cls(sizes, _collect_lookup_maps(entries.where(~is_wide)), wide)._storing(
            entries.where(is_wide)
        )

    @classmethod
    def of_mapping(cls, mappings: Mapping[str, Mapping[str, float]]) -> CategoryLookup:
        """Build a lookup from in-memory mappings. Wide columns are stored in a table to keep query plans small."""
        size_stats = {
            name: (len(mapping), sum(len(cat.encode()) for cat in mapping))
            for name, mapping in mappings.items()
        }
        lookup = cls(
            {name: len(mapping) for name, mapping in mappings.items()}, mappings
        )
        if not (wide := select_tables_to_join(size_stats)):
            return lookup
        return replace(lookup, wide=wide)._storing(
            lookup.only(wide).entries(SparkSession.active())
        )

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return all entries as `ENTRY_SCHEMA` rows, the format accepted by `of`."""
        narrow = (
            (name, mapping)
            for name, mapping in self.inline.items()
            if name not in self.wide
        )
        rows = [
            (name, *entry, rank)
            for name, mapping in narrow
            for rank, entry in enumerate(mapping.items())
        ]
        inline_df = create_local_df(spark, rows, ENTRY_SCHEMA).coalesce(1)
        return inline_df.unionByName(self.stored) if self.wide else inline_df

    def only(self, columns: Collection[str]) -> CategoryLookup:
        """Restrict the lookup to `columns`, in the given order, ignoring any it does not contain."""
        names = [name for name in columns if name in self.sizes]
        wide = [name for name in self.wide if name in columns]
        stored = self.stored.where(F.col("column_name").isin(wide)) if wide else None
        return CategoryLookup(
            {n: self.sizes[n] for n in names},
            {n: self.inline[n] for n in names},
            wide,
            stored,
        )

    def numbered(self) -> CategoryLookup:
        """Replace each category's value and rank with its index within the column, breaking ties by code point."""
        indexes = {
            name: {cat: index for index, cat in enumerate(mapping)}
            for name, mapping in self.inline.items()
        }
        if not self.wide:
            return replace(self, inline=indexes)
        indexed_df = with_row_index(
            self.stored.drop("value"), ["column_name"], ["rank", "category"]
        )
        entries = indexed_df.selectExpr(
            "column_name", "category", "double(place) AS value", "place AS rank"
        )
        return replace(self, inline=indexes)._storing(entries)

    def total(self, name: str) -> float:
        """Return the sum of a column's values, or 0 if the column is not in the lookup."""
        if name in self.wide:
            return self.only([name]).stored.agg(F.sum("value")).first()[0]
        return sum(self.inline.get(name, {}).values())

    def prepared(self, df: DataFrame, key: str) -> DataFrame:
        """Add the `joined_columns` required by `value`. Hot keys not kept inline rely on Spark's skew join handling."""
        row_id = F.col(quoted(key)).cast("string") if key in df.columns else F.lit(None)
        for name, joined_col in zip(self.wide, self.joined_columns, strict=True):
            join_key = F.when(
                F.isnan(self._held(name, math.nan)), F.expr(filled_category(name))
            ).otherwise(row_id)
            entries = self.only([name]).stored.selectExpr(
                "category AS _category", f"value AS {joined_col}"
            )
            df = df.withColumn("_probe", join_key).join(
                entries, F.col("_probe") == F.col("_category"), "left"
            )
            df = df.drop("_probe", "_category")
        return df

    @property
    def joined_columns(self) -> list[str]:
        """The names of the columns added by `prepared`."""
        return [f"_looked_up_{index}" for index in range(len(self.wide))]

    def value(self, name: str, default: float) -> Column:
        """Look up the value for the category in column `name`, or `default`. Apply to the output of `prepared`."""
        if name not in self.wide:
            return self._held(name, default)
        joined_value = F.col(self.joined_columns[self.wide.index(name)])
        return F.coalesce(
            F.nanvl(self._held(name, math.nan), joined_value), F.lit(float(default))
        )

    def _held(self, name: str, default: float) -> Column:
        return lookup_literal(
            F.expr(filled_category(name)), self.inline.get(name, {}), default
        )

    def _storing(self, wide_entries: DataFrame) -> CategoryLookup:
        if not self.wide:
            return self
        stored = store_entries(wide_entries)
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy("rank", "category")
        )
        top_df = stored.withColumn("place", row_number).where(
            F.col("place") <= FREQUENT_KEYS
        )
        frequent = _collect_lookup_maps(
            top_df.where(F.octet_length("category") <= FREQUENT_BYTES)
        )
        return replace(
            self,
            inline={**self.inline, **{n: frequent.get(n, {}) for n in self.wide}},
            stored=stored,
        )


def store_entries(entries: DataFrame) -> DataFrame:
    """Write `ENTRY_SCHEMA` rows to a new table in the shared scratch directory."""
    return write_table(
        entries, new_scratch_dir(entries.sparkSession, "categories"), "entries"
    )


def _collect_lookup_maps(entries: DataFrame) -> dict[str, dict[str, float]]:
    mappings: dict[str, dict[str, float]] = {}
    for name, _, category, value in sorted(
        entries.select("column_name", "rank", "category", "value").collect()
    ):
        mappings.setdefault(name, {})[category] = value
    return mappings
