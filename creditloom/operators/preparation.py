"""Data preparation for modelling: imputation, sampling and train/holdout splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.catalog import ID, LABEL_COL
from creditloom.functions.cleaning import filled_category, filled_number, quoted
from creditloom.functions.hashing import NUM_BUCKETS, SEED, hash_bucket
from creditloom.operators.roles import ColumnRoles

SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.8

SUBSET = "subset"
IS_TRAIN = f"{SUBSET} = 'train'"
IS_HOLDOUT = f"{SUBSET} = 'holdout'"


def fill_missing(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Fill missing categories with 'unknown' and missing numbers with 0, casting numeric features to double.

    The fill values are constants, so imputing before the split causes no data leakage.
    """
    fill_exprs = {name: filled_number(name) for name in roles.numeric}
    fill_exprs |= {name: filled_category(name) for name in roles.categorical}
    return df.selectExpr(
        *(
            f"{fill_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def filter_valid_rows(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Keep rows whose id parses as an integer and whose label parses as 0 or 1, casting both to bigint.

    In a converted export, a single missing or non-numeric value turns either column into a double or string.
    """

    def to_bigint_sql(name: str) -> str:
        if df.schema[name].dataType.simpleString() == "bigint":
            return quoted(name)
        decimal_sql = f"try_cast({quoted(name)} AS DECIMAL(38, 18))"
        return f"IF({decimal_sql} % 1 = 0, try_cast({decimal_sql} AS BIGINT), NULL)"

    typed_df = df.withColumns(
        {name: F.expr(to_bigint_sql(name)) for name in (roles.key, roles.label)}
    )
    return typed_df.where(
        F.col(quoted(roles.key)).isNotNull() & F.col(quoted(roles.label)).isin(0, 1)
    )


def select_label_and_features(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Select the label, aliased to `label`, and the features. The id is excluded so models cannot learn from it."""
    return df.select(roles.as_label(), *map(quoted, roles.features))


def sample(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    key: str | None = ID,
    seed: int = SEED,
) -> DataFrame:
    """Sample each row with probability `fraction`.

    With a `key`, selection depends only on the key's hash, and smaller samples are subsets of larger ones.
    Without one, the result also depends on the partitioning.
    """
    if key is None:
        return df.sample(fraction=float(fraction), seed=seed)
    return (
        df
        if fraction >= 1
        else df.where(hash_bucket(key, "sample", seed) < round(fraction * NUM_BUCKETS))
    )


def with_train_holdout_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    key: str | None = ID,
    seed: int = SEED,
) -> DataFrame:
    """Add a `subset` column, 'train' or 'holdout'. Without a `key`, it depends on the partitioning, as in `sample`."""
    bucket = (
        F.rand(seed) * NUM_BUCKETS if key is None else hash_bucket(key, "split", seed)
    )
    return df.withColumn(
        SUBSET,
        F.when(bucket < round(train_fraction * NUM_BUCKETS), "train").otherwise(
            "holdout"
        ),
    )


def split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    key: str | None = ID,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into disjoint training and holdout sets that together cover all rows."""
    if key is None:
        train_df, holdout_df = df.randomSplit(
            [train_fraction, 1 - train_fraction], seed
        )
        return train_df, holdout_df
    split_df = with_train_holdout_split(df, train_fraction, key, seed)
    return split_df.where(IS_TRAIN).drop(SUBSET), split_df.where(IS_HOLDOUT).drop(
        SUBSET
    )


def class_balance(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    key: str = ID,
    label: str = LABEL_COL,
) -> DataFrame:
    """Compute each class's row count and share, grouped by sample membership and train/holdout subset."""
    in_sample = (hash_bucket(key, "sample") < round(fraction * NUM_BUCKETS)).alias(
        "in_sample"
    )
    counts = (
        with_train_holdout_split(df, key=key)
        .groupBy(in_sample, SUBSET, label)
        .agg(F.count("*").alias("n_rows"))
    )
    group_total = F.sum("n_rows").over(Window.partitionBy("in_sample", SUBSET))
    return counts.withColumn("class_share", F.col("n_rows") / group_total)
