"""Running totals and row indexes that scale to large or skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.session import reliable_checkpoint


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's exclusive running sum (`<measure>_before`) and group total (`<measure>_total`).

    `order_by` must be unique within a group. A window over `group_cols` would sort each group in a single
    task. Instead, the rows are range-partitioned, so a group can span several partitions. Windows run within
    each partition, and the group's sum over the preceding partitions is added as an offset. Range boundaries
    come from sampling, so the partitioned rows are checkpointed to give both steps the same partitioning.
    """
    partitioned_df = reliable_checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct(*group_cols, "_slice")

    group_window = Window.partitionBy(*group_cols)
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can cross its boundaries, so this has at most two rows per partition.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .select(
            join_key.alias("_piece"),
            F.count("*").over(group_window).alias("_slices"),
            F.struct(
                *(
                    F.sum(measure).over(preceding_partitions).alias(measure)
                    for measure in measures
                )
            ).alias("_before"),
            F.struct(
                *(
                    F.sum(measure).over(group_window).alias(measure)
                    for measure in measures
                )
            ).alias("_total"),
        )
        .where("_slices > 1")
    )

    local_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    preceding_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {f"_{m}_before": F.sum(m).over(preceding_rows) for m in measures}
    local_sums |= {f"_{m}_total": F.sum(m).over(all_rows) for m in measures}
    return (
        partitioned_df.withColumns(local_sums)
        .join(F.broadcast(offsets_df), join_key == F.col("_piece"), "left")
        .selectExpr(
            *(f"`{name}`" for name in df.columns),
            *(
                f"coalesce(_before.{m}, 0) + coalesce(_{m}_before, 0) AS {m}_before"
                for m in measures
            ),
            *(f"coalesce(_total.{m}, _{m}_total) AS {m}_total" for m in measures),
        )
    )


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "place",
) -> DataFrame:
    """Add a zero-based row index within each group. Scales to groups of any size."""
    indexed_df = with_running_totals(
        df.withColumn("_row", F.lit(1)), group_cols, order_by, ["_row"]
    )
    return indexed_df.withColumnRenamed("_row_before", output_col).drop(
        "_row", "_row_total"
    )
