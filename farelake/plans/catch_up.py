"""Find and rebuild only the daily partitions that are out of sync with their upstream layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, lit, when

from farelake.operators.distinct import checksum
from farelake.operators.payloads import STATUS_COLUMN
from farelake.plans.promote import promote_days
from farelake.plans.refine import decode_for_silver, refine_days
from farelake.sources.layers import Layer, ParquetLayer, collect_distinct_days
from farelake.sources.raw import read_payloads
from farelake.workspace import materialize


def catch_up_silver(
    raws: Sequence[Layer],
    silver: ParquetLayer,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Refine only the days on which silver differs from raw, for example after late arrivals.

    Returns a daily report with silver's ``rows_before``, its ``missing`` and ``extra`` record counts, and
    an ``action``: no_raw (nothing to compare against), added (new to silver), current or rebuilt.
    Only days present in both layers are compared record by record; the rest are just counted.
    Purged trips do not count as missing, and salvaged trips do not count as extra.
    """
    silver.recover()
    raw_days = {day for raw in raws for day in raw.days(first, last)}
    silver_days = set(silver.days(first, last))
    new_days = sorted(raw_days - silver_days)

    silver.require_known_fields(sorted(raw_days & silver_days))
    comparison_df = materialize(
        _compare_records(raws, silver, sorted(raw_days & silver_days))
    )
    stale_days = collect_distinct_days(
        _with_action(comparison_df).filter(col("action").isin("added", "rebuilt"))
    )
    refine_days(raws, silver, new_days + stale_days)

    row_count = col("rows")
    is_new = col("date").isin(new_days)
    counts_df = silver.rows_per_day("rows", sorted(raw_days ^ silver_days)).select(
        "date",
        when(~is_new, row_count).alias("held"),
        when(is_new, row_count).alias("wanted"),
    )
    return materialize(
        _with_action(
            comparison_df.unionByName(counts_df, allowMissingColumns=True).fillna(0)
        )
    )


def catch_up_gold(
    silver: ParquetLayer,
    gold: ParquetLayer,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Promote the days on which gold differs from silver, for example after a purge or an interrupted refresh.

    Returns a daily report with ``silver_rows``, the previous ``gold_rows``, and an ``action``: dropped (because
    silver dropped it), no_silver (gold is unchanged), added, current or rebuilt. Days are compared by checksum to
    avoid shuffling records. The copy also avoids a shuffle, unless gold has too many withdrawals to broadcast.
    """
    for layer in (silver, gold):
        layer.recover()
        layer.require_known_fields(layer.days(first, last))

    def summarize_by_day(df: DataFrame, layer_name: str) -> DataFrame:
        return df.groupBy("date").agg(
            count("*").alias(f"{layer_name}_rows"),
            checksum(gold.schema.names).alias(layer_name),
        )

    action = (
        when(isnull("silver") & col("date").isin(silver.dropped_days()), "dropped")
        .when(isnull("silver"), "no_silver")
        .when(isnull("gold"), "added")
        .when(col("silver") == col("gold"), "current")
        .otherwise("rebuilt")
    )
    silver_df = gold.withdrawals.exclude(silver.read(silver.days(first, last)))
    gold_df = gold.read(gold.days(first, last))
    joined_df = summarize_by_day(silver_df, "silver").join(
        summarize_by_day(gold_df, "gold"), "date", "full"
    )
    report = materialize(
        joined_df.select(
            "date", "silver_rows", "gold_rows", action.alias("action")
        ).fillna(0)
    )
    stale_days = collect_distinct_days(
        report.filter(col("action").isin("added", "rebuilt", "dropped"))
    )
    needs_shuffle = gold.withdrawals.need_shuffle()
    promote_days(silver, gold, stale_days, needs_shuffle, pack=not needs_shuffle)
    return report


def _compare_records(
    raws: Sequence[Layer], silver: ParquetLayer, days: Sequence[str]
) -> DataFrame:
    """Count silver rows (``held``), distinct raw records (``wanted``) and records in both (``shared``) per day."""
    decoded_df = decode_for_silver(silver, read_payloads(raws, days), days).drop(
        STATUS_COLUMN
    )
    expected_df = silver.withdrawals.exclude(decoded_df).withColumn(
        "_is_wanted", lit(True)
    )
    actual_df = silver.read(days).withColumn("_is_wanted", lit(False))
    in_raw = col("_in_raw")
    silver_count = col("_copies")
    return (
        expected_df.unionByName(actual_df)
        .groupBy(*silver.dated_schema.fieldNames())
        .agg(
            bool_or("_is_wanted").alias("_in_raw"),
            count_if(~col("_is_wanted")).alias("_copies"),
        )
        .groupBy("date")
        .agg(
            F.sum(silver_count).alias("held"),
            count_if(in_raw).alias("wanted"),
            count_if(in_raw & (silver_count > 0)).alias("shared"),
        )
    )


def _with_action(counts_df: DataFrame) -> DataFrame:
    actual = col("held")
    expected = col("wanted")
    matched = col("shared")
    action = (
        when(expected == 0, "no_raw")
        .when(actual == 0, "added")
        .when((actual == matched) & (expected == matched), "current")
        .otherwise("rebuilt")
    )
    return counts_df.select(
        "date",
        actual.alias("rows_before"),
        (expected - matched).alias("missing"),
        when(expected > 0, actual - matched).otherwise(0).alias("extra"),
        action.alias("action"),
    )
