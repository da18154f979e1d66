"""Order-dependent operators that never sort a whole group in one task.

A window partitioned by league or worker would send a large share of a table to one task. These
operators split the rows into ordered ranges (*slices*) instead. They process each slice separately
and propagate a one-row summary from each slice to the next.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lag,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    spark_partition_id,
    struct,
    when,
)

from statlake.operators.joins import MAX_BROADCAST_ROWS
from statlake.sources.folders import ensure_checkpoint_dir


def with_range_slices(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Range-partition and sort the rows by `order_by`, adding the partition id as `slice`.

    The `sequence` column numbers each slice's rows consecutively from an arbitrary start. Range
    bounds are sampled, so the result is checkpointed to give all consumers the same partitioning,
    even after an executor is lost.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return (
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"slice": spark_partition_id(), "sequence": monotonically_increasing_id()}
        )
        .checkpoint()
    )


def number_all_rows(
    rows: DataFrame, order_by: Sequence[str | Column], name: str, start: int
) -> DataFrame:
    """Add consecutive bigint row numbers from `start`. Collects one row per slice to the driver."""
    sliced = with_range_slices(rows, order_by)
    slice_stats = sliced.groupBy("slice").agg(count("*"), F.min("sequence")).collect()
    offsets = [0] * (max((row["slice"] for row in slice_stats), default=0) + 1)
    for slice_id, n_rows, min_sequence in sorted(slice_stats):
        offsets[slice_id] = start - min_sequence
        start += n_rows
    row_number = col("sequence") + get(lit(offsets), "slice")
    return sliced.select(*rows.columns, row_number.alias(name))


def sum_preceding(
    rows: DataFrame, order_by: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer `value_col`. Collects one row per slice."""
    sliced = with_range_slices(rows, order_by)
    totals = dict(sliced.groupBy("slice").agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(n, 0) for n in range(max(totals, default=0))), initial=0
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy("slice").orderBy("sequence")
    ) - col(value_col)
    prefix_sum = get(lit(list(offsets)), "slice") + local_sum
    return sliced.select(*rows.columns, prefix_sum.alias(name))


def number_rows(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str,
) -> DataFrame:
    """Add consecutive bigint row numbers from 1 within each group. Group keys must not be null.

    The window that computes slice offsets processes only one row per group and slice.
    """
    sliced = with_range_slices(rows, [*group_by, *order_by])
    slice_stats = sliced.groupBy(*group_by, "slice").agg(
        count("*").alias("size"), F.max("sequence").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy(*group_by).orderBy("slice"))
    offsets = slice_stats.select(
        *group_by, "slice", (running_count - col("last")).alias("shift")
    )
    offsets = offsets.checkpoint()
    if offsets.count() <= MAX_BROADCAST_ROWS:
        offsets = broadcast(offsets)
    row_number = col("sequence") + col("shift")
    return sliced.join(offsets, [*group_by, "slice"]).select(
        *rows.columns, row_number.alias(name)
    )


def collapse_runs(
    sliced: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse consecutive rows with the same non-null `value_col` into runs (gaps and islands).

    `sliced` comes from `with_range_slices`. Each output row has the `group_by` columns, a 1-based
    `run_no`, `value_col`, `length`, the `first` and `last` row's `order_by` columns as structs,
    the `previous` run's value, and `is_last`.
    """
    # Slice boundaries split runs into segments, numbered from 0 within each slice.
    slice_window = Window.partitionBy(*group_by, "slice").orderBy(*order_by)
    value_changed = col(value_col) != col("before")
    segments = (
        sliced.withColumn("before", lag(value_col).over(slice_window))
        .withColumn("piece", count_if(value_changed).over(slice_window))
        .groupBy(*group_by, "slice", "piece", value_col)
        .agg(
            F.min(struct(*order_by)).alias("first"),
            F.max(struct(*order_by)).alias("last"),
            count("*").alias("length"),
            F.max(when(value_changed, col("before"))).alias("previous"),
        )
        .checkpoint()
    )

    # Per slice: its first run number, the preceding value if different, and the group's run count.
    group_window = Window.partitionBy(*group_by)
    cross_slice_window = group_window.orderBy("slice")
    starts_new_run = ~col("head").eqNullSafe(col("before"))
    slice_stats = (
        segments.groupBy(*group_by, "slice")
        .agg(
            min_by(value_col, "piece").alias("head"),
            max_by(value_col, "piece").alias("tail"),
            F.max("piece").alias("changes"),
        )
        .withColumn("before", lag("tail").over(cross_slice_window))
        .withColumn("opened", col("changes") + starts_new_run.cast("int"))
        .select(
            *group_by,
            "slice",
            nullif("before", "head").alias("entered_from"),
            (F.sum("opened").over(cross_slice_window) - col("changes")).alias(
                "first_run"
            ),
            F.sum("opened").over(group_window).alias("runs"),
        )
    )

    return (
        segments.join(slice_stats, [*group_by, "slice"])
        .withColumn("run_no", col("first_run") + col("piece"))
        .groupBy(*group_by, "run_no", value_col)
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max(coalesce("previous", "entered_from")).alias("previous"),
            bool_or(col("run_no") == col("runs")).alias("is_last"),
        )
    )


def with_min_following(
    sliced: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the minimum non-null `value` over all following rows in the same group.

    If `value` is a struct that starts with the `order_by` columns, this finds the next row with a
    value, like a forward as-of join without generating row pairs. `sliced` must have a `slice`
    column that is non-decreasing in `order_by`, such as a timestamp truncated to the hour.
    """
    candidates = sliced.withColumn("candidate", value)
    following_slices = (
        Window.partitionBy(*group_by)
        .orderBy(desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following_slice_mins = (
        candidates.groupBy(*group_by, "slice")
        .agg(F.min("candidate").alias("least"))
        .select(
            *group_by, "slice", F.min("least").over(following_slices).alias("beyond")
        )
    )
    following_rows = (
        Window.partitionBy(*group_by, "slice")
        .orderBy(*map(desc, order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("within", F.min("candidate").over(following_rows))
        .join(following_slice_mins, [*group_by, "slice"])
        .select(*sliced.columns, least("within", "beyond").alias(name))
    )
