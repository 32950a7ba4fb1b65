"""Skew-resistant ranks, quantiles and run-length encoding for groups of any size.

A window function processes a whole group in one task. These operators instead range-partition the
rows into chunks of about equal size, process each chunk, and then merge the groups that span a chunk
boundary. A boundary splits at most one group, so merging involves a few rows per chunk, regardless
of the data. Only those rows are broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from farelake.workspace import materialize


def compute_rank_ranges(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return one row per group and distinct value, with the value's exact rank range in the sorted group.

    Rows with that value occupy ranks ``first_rank`` to ``last_rank``, counted from 1 up to the group's ``size``.
    """
    value_counts = materialize(
        _with_chunk_id(rows.groupBy(*group_cols, value).count(), [*group_cols, value])
    )

    chunk_window = Window.partitionBy(*group_cols).orderBy("_chunk")
    subtotal = col("_part")
    split_groups = (
        value_counts.groupBy(*group_cols, "_chunk")
        .agg(F.sum("count").alias("_part"))
        .withColumns(
            {
                "_earlier": F.sum(subtotal).over(chunk_window) - subtotal,
                "_whole": F.sum(subtotal).over(_unbounded_window(chunk_window)),
            }
        )
        .filter(subtotal < col("_whole"))
    )

    value_window = Window.partitionBy(*group_cols, "_chunk").orderBy(value)
    last_rank = F.sum("count").over(value_window) + coalesce("_earlier", lit(0))
    return value_counts.join(
        broadcast(split_groups), [*group_cols, "_chunk"], "left"
    ).select(
        *group_cols,
        value,
        (last_rank - col("count") + 1).alias("first_rank"),
        last_rank.alias("last_rank"),
        coalesce("_whole", F.sum("count").over(_unbounded_window(value_window))).alias(
            "size"
        ),
    )


def compute_lower_medians(
    rows: DataFrame, group_cols: Sequence[str], value: str
) -> DataFrame:
    """Return each group's ``size`` and lower ``median``, the value at rank ceil(size / 2)."""
    median_rows = compute_rank_ranges(rows, group_cols, value).filter(
        _contains_rank(shiftright(col("size") + 1, 1))
    )
    return median_rows.select(*group_cols, "size", col(value).alias("median"))


def compute_quantiles(
    rows: DataFrame, group_cols: Sequence[str], value: str, **probabilities: float
) -> DataFrame:
    """Return each group's ``size`` and one exact, linearly interpolated quantile column per named probability."""

    def interpolate_quantile(probability: float) -> Column:
        position = (col("size") - 1) * probability
        lower_value = F.max(when(_contains_rank(floor(position) + 1), col(value)))
        upper_value = F.max(when(_contains_rank(ceil(position) + 1), col(value)))
        return lower_value + (upper_value - lower_value) * (position - floor(position))

    quantile_aggs = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        compute_rank_ranges(rows, group_cols, value)
        .groupBy(*group_cols, "size")
        .agg(*quantile_aggs)
    )


def collapse_runs(
    rows: DataFrame, key_col: str, order_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``value_cols`` into one row.

    Returns the key and the values, with ``run``, numbered from 1 within the key; its ``length``;
    ``starts``, the first order column of its first row; and ``ends``, the start of the next run,
    or null. Keys must not be null, and ``order_cols`` must be unique within a key.
    """
    materialized = materialize(
        rows.select(key_col, *order_cols, *value_cols)
    )  # Range sampling adds an extra scan.
    states = materialized.select(
        key_col, *order_cols, struct(*value_cols).alias("_state")
    )
    runs = materialize(
        _collapse_runs_within_chunks(
            _with_chunk_id(states, [key_col, *order_cols]), key_col, order_cols
        )
    )

    # Only the first and last run of a chunk's first and last key can span a chunk boundary.
    is_first_or_last = (col("run") == 1) | isnull("ends")
    boundary_keys = runs.groupBy("_chunk").agg(
        explode(array(F.min(key_col), F.max(key_col))).alias(key_col)
    )
    boundary_runs = runs.filter(is_first_or_last).join(
        broadcast(boundary_keys), ["_chunk", key_col], "left_semi"
    )
    numbered_runs = materialize(_number_runs_across_chunks(boundary_runs, key_col))

    sort_key = struct("_chunk", "run")
    merged_runs = numbered_runs.groupBy(key_col, col("_number").alias("_run")).agg(
        min_by("_state", sort_key).alias("_state"),
        F.sum("length").alias("length"),
        F.min("starts").alias("starts"),
        max_by("ends", sort_key).alias("ends"),
    )
    run_offsets = numbered_runs.filter(col("run") == 1).select(
        "_chunk", key_col, (col("_number") - 1).alias("_shift")
    )
    interior_runs = (
        runs.join(broadcast(run_offsets), ["_chunk", key_col], "left")
        .filter(isnull("_shift") | ~is_first_or_last)
        .withColumn("_run", col("run") + coalesce("_shift", lit(0)))
    )
    return merged_runs.unionByName(interior_runs.select(*merged_runs.columns)).select(
        key_col, "_state.*", col("_run").alias("run"), "length", "starts", "ends"
    )


def _with_chunk_id(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``_chunk``, the range partition id by ``order_cols``. Boundaries are sampled, so materialize before reuse."""
    return rows.repartitionByRange(*order_cols).withColumn(
        "_chunk", spark_partition_id()
    )


def _collapse_runs_within_chunks(
    chunked_df: DataFrame, key_col: str, order_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy("_chunk", key_col).orderBy(*order_cols)
    run_starts = chunked_df.withColumns(
        {
            "_row": row_number().over(window),
            "_rows": count("*").over(_unbounded_window(window)),
            "_repeats": col("_state").eqNullSafe(lag("_state").over(window)),
        }
    ).filter(~col("_repeats"))
    return run_starts.select(
        "_chunk",
        key_col,
        "_state",
        row_number().over(window).cast("long").alias("run"),
        (coalesce(lead("_row").over(window), col("_rows") + 1) - col("_row")).alias(
            "length"
        ),
        col(order_cols[0]).alias("starts"),
        lead(order_cols[0]).over(window).alias("ends"),
    )


def _number_runs_across_chunks(boundary_runs: DataFrame, key_col: str) -> DataFrame:
    """Assign each boundary run its ``_number`` within the key. Parts of a run split across chunks share a number."""
    window = Window.partitionBy(key_col).orderBy("_chunk", "run")
    is_continuation = col("_state").eqNullSafe(lag("_state").over(window))
    increment = (
        when(col("run") > 1, col("run") - 1).when(is_continuation, 0).otherwise(1)
    )
    increments_df = boundary_runs.withColumns(
        {"_step": increment, "ends": coalesce("ends", lead("starts").over(window))}
    )
    return increments_df.withColumn("_number", F.sum("_step").over(window))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("first_rank"), col("last_rank"))
