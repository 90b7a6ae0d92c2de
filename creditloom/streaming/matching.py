"""Stateful join of the application and outcome streams, where either side may arrive first.

A built-in stream-stream join would keep every row in state until the watermark passes, and could not retract a
match that a correction replaces. Instead, messages and outcome reports are unioned into one event stream, and keyed
state holds the latest event of each type per application. A micro-batch reads only the state for the IDs it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from creditloom.catalog import (
    ID,
    LABEL_COL,
    MESSAGE_ORDER_COLUMNS,
    OUTCOME_ORDER_COLUMNS,
)
from creditloom.operators.versions import filter_valid_outcomes

# Bucket consecutive IDs into one state row to amortise the overhead of each Python call.
IDS_PER_STATE_ROW = 64

_NULL_TIMESTAMP = -(2**63)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_STATE_SCHEMA = "facts array<struct<id: long, is_report: boolean, time: long, fact_id: long, numbers: binary>>"
_CHANGE_SCHEMA = f"{ID} long, sign int, is_correction boolean, time long, detail array<double>, label long"


def join_outcomes_changelog(
    feed: DataFrame, detail: Column, outcomes: DataFrame
) -> DataFrame:
    """Join messages to outcome reports by application ID, and return the changes as a changelog stream.

    A joined row has the latest message's `time` and `detail` (an array of doubles) and the latest report's `label`.
    `sign` is 1 for an insert and -1 for a retraction. A correction emits a retraction and an insert, both
    flagged with `is_correction`.
    """

    def to_events(
        df: DataFrame, is_report: bool, order_cols: tuple[str, str], payload: Column
    ) -> DataFrame:
        event_time = F.expr(
            f"timestampdiff(MICROSECOND, {_EPOCH}, CAST({order_cols[0]} AS TIMESTAMP_NTZ))"
        )
        return df.select(
            F.col(ID).cast("long").alias("id"),
            F.lit(is_report).alias("is_report"),
            F.coalesce(event_time, F.lit(_NULL_TIMESTAMP)).alias("time"),
            F.col(order_cols[1]).alias("fact_id"),
            payload.cast("array<double>").alias("numbers"),
        )

    messages_df = to_events(
        feed.dropna(subset=[ID]), False, MESSAGE_ORDER_COLUMNS, detail
    )
    events_df = messages_df.union(
        to_events(
            filter_valid_outcomes(outcomes),
            True,
            OUTCOME_ORDER_COLUMNS,
            F.array(LABEL_COL),
        )
    )
    changelog_df = (
        events_df.mapInArrow(_keep_latest_within_batch, events_df.schema)
        .withColumn("state_row", F.expr(f"id DIV {IDS_PER_STATE_ROW}"))
        .groupBy("state_row")
        .applyInPandasWithState(
            _update_join_state,
            _CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changelog_df.withColumn(
        "time",
        F.expr(
            f"timestampadd(MICROSECOND, nullif(time, {_NULL_TIMESTAMP}L), {_EPOCH})"
        ),
    )


def _keep_latest_within_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep the latest event per ID and type in each Arrow batch, so that hot keys do not skew the shuffle."""
    for batch in batches:
        ids, is_report, event_times, event_ids = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:4]
        )
        sort_indices = np.lexsort((event_ids, event_times, is_report, ids))
        is_latest = np.ones(len(sort_indices), bool)
        is_latest[:-1] = (np.diff(ids[sort_indices]) != 0) | np.diff(
            is_report[sort_indices]
        )
        yield batch.take(sort_indices[is_latest])


def _update_join_state(
    _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    stored_events = state.get[0] if state.exists else []
    old_events = {
        (app_id, is_report): (event_time, event_id, bytes(payload))
        for app_id, is_report, event_time, event_id, payload in stored_events
    }
    latest_events = dict(old_events)
    for pdf in pdfs:
        columns = (
            pdf[name].tolist()
            for name in ("id", "is_report", "time", "fact_id", "numbers")
        )
        for app_id, is_report, event_time, event_id, payload in zip(
            *columns, strict=True
        ):
            if (app_id, is_report) not in latest_events or (
                event_time,
                event_id,
            ) > latest_events[app_id, is_report][:2]:
                latest_events[app_id, is_report] = (
                    event_time,
                    event_id,
                    np.asarray(payload, float).tobytes(),
                )
    state.update(([(*key, *event) for key, event in latest_events.items()],))

    def get_joined_row(events: dict, app_id: int) -> tuple | None:
        message = events.get((app_id, False))
        report = events.get((app_id, True))
        return (
            message
            and report
            and (message[0], message[2], int(np.frombuffer(report[2])[0]))
        )

    changes = []
    for app_id in {app_id for app_id, _ in latest_events}:
        old_row = get_joined_row(old_events, app_id)
        new_row = get_joined_row(latest_events, app_id)
        if old_row != new_row:
            for sign, (event_time, detail, label) in (
                ((-1, old_row), (1, new_row)) if old_row else ((1, new_row),)
            ):
                changes.append(
                    (
                        app_id,
                        sign,
                        bool(old_row),
                        event_time,
                        np.frombuffer(detail),
                        label,
                    )
                )
    if changes:
        yield pd.DataFrame(
            changes, columns=[ID, "sign", "is_correction", "time", "detail", "label"]
        )
