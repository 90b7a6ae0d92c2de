"""Labelled training data, encoded once and reused across models."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.cleaning import quoted
from creditloom.operators.encoding import Encoding, fit_encoding
from creditloom.operators.roles import ColumnRoles
from creditloom.session import cached, ensure_parallelism


@dataclass(frozen=True)
class TrainingSet:
    """Encoded `rows` with `key`, `label`, `inputs` and any passthrough columns. The key is never a feature."""

    rows: DataFrame
    encoding: Encoding

    def where(self, condition: Column | str) -> TrainingSet:
        """Filter the rows, keeping the same encoding."""
        return replace(self, rows=self.rows.where(condition))


def encode(
    df: DataFrame,
    roles: ColumnRoles,
    passthrough_cols: Sequence[str] = (),
    encoding: Encoding | None = None,
) -> TrainingSet:
    """Encode the labelled rows of `df`, fitting an encoding on them if none is given."""
    label = F.col(quoted(roles.label)).cast("double").alias("label")
    labelled_df = df.where(label.isNotNull())
    encoding = encoding or fit_encoding(labelled_df, roles)
    key = F.col(quoted(roles.key)).alias("key")
    return TrainingSet(
        encoding.compact(
            ensure_parallelism(labelled_df, roles.key),
            roles.key,
            [key, label, *passthrough_cols],
        ),
        encoding,
    )


@contextmanager
def training_set(
    df: DataFrame,
    roles: ColumnRoles,
    passthrough_cols: Sequence[str] = (),
    fit_filter: Column | str | None = None,
) -> Iterator[TrainingSet]:
    """Encode `df` and cache the result for the duration of the context.

    The category encoding is fitted on all labelled rows, or on the rows matching `fit_filter` if it is given.
    """
    training = encode(
        df,
        roles,
        passthrough_cols,
        None if fit_filter is None else fit_encoding(df.where(fit_filter), roles),
    )
    with cached(training.rows):
        yield training
