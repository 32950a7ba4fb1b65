"""Approximate queries using sketches whose size does not grow with the data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, LongType

from farelake.functions.fares import is_finite
from farelake.functions.text import utf8_text
from farelake.operators.bloom import might_contain
from farelake.operators.payloads import decode
from farelake.schemas import TRIP_SCHEMA, build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import ParquetLayer

# 2**14 HyperLogLog buckets: at most 16 KB per day, with a standard error under 1%.
HLL_BUCKET_BITS = 14

PERCENTS = (1, 25, 50, 75, 95, 99)

# A KLL sketch of this size takes about 50 KB and has a rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 2048

# Tracking this many keys keeps the error of any count under 0.2% of all messages.
TRACKED_KEYS = 1000

# Reporting threshold, midway between the share that must be reported (1%) and the share that must not (0.5%).
HOT_KEY_SHARE = 0.0075

# Partial sketches are first merged in this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


class DistinctKeySketches:
    """Daily HyperLogLog sketches for estimating distinct keys over any date range without rescanning trips."""

    def __init__(self, folder: Folder) -> None:
        self.sketches = ParquetLayer(
            folder, build_schema(row_count=LongType(), sketch=BinaryType())
        )

    def merge(self, trips: DataFrame) -> None:
        """Overwrite the sketches for whole days. Keys are hashed first because the sketch ignores empty strings."""
        key_hash = when(isnotnull("key"), xxhash64("key"))
        daily_sketches = trips.groupBy("date").agg(
            count("*").alias("row_count"),
            hll_sketch_agg(key_hash, HLL_BUCKET_BITS).alias("sketch"),
        )
        self.sketches.replace(daily_sketches, gather=False)

    def read(self) -> DataFrame:
        """Return each day's ``row_count`` with daily, rolling 7-day and cumulative distinct key estimates."""
        date_window = Window.orderBy(
            unix_date(col("date").cast("date"))
        )  # Unpartitioned, but only one row per day.
        merged_sketch = hll_union_agg("sketch")
        return self.sketches.read().select(
            "date",
            "row_count",
            hll_sketch_estimate("sketch").alias("keys_day"),
            hll_sketch_estimate(
                merged_sketch.over(date_window.rangeBetween(-6, 0))
            ).alias("keys_7d"),
            hll_sketch_estimate(merged_sketch.over(date_window)).alias("keys_to_date"),
        )


def fare_percentiles(trips: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTS`` percentiles of finite fares, per day and overall (scope ``all``).

    Each fare is added only to its daily sketch. The ``all`` scope is computed by merging the daily sketches.
    """
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    quantiles = lit([percent / 100 for percent in PERCENTS])
    estimates = (
        trips.filter(is_finite(col("fare_amount")))
        .select("date", "fare_amount", _merge_group())
        .groupBy("date", "merge_group")
        .agg(kll_sketch_agg_double("fare_amount", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("date")
        .agg(merged_sketch)
        .rollup("date")
        .agg(merged_sketch)
        .select(
            "date",
            kll_sketch_get_n_double("sketch").alias("fares"),
            lit(list(PERCENTS)).alias("percent"),
            kll_sketch_get_quantile_double("sketch", quantiles).alias("estimate"),
        )
    )
    exploded = estimates.select(
        "date", "fares", inline(arrays_zip("percent", "estimate"))
    )
    return exploded.select(
        coalesce("date", lit("all")).alias("scope"), "percent", "fares", "estimate"
    )


def hot_keys(messages: DataFrame) -> DataFrame:
    """Find keys that account for about 1% or more of keyed messages, in one pass and without shuffling by key."""
    partial_sketches = (
        messages.filter(isnotnull("key"))
        .select(utf8_text("key").alias("key"), _merge_group())
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
            count("*").alias("total"),
        )
    )
    # Group by a constant. Otherwise, tasks with no rows emit an empty sketch, which Spark cannot serialize.
    top_keys = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {TRACKED_KEYS})"
        ).alias("top"),
        F.sum("total").alias("total_messages"),
    )
    key_counts = top_keys.select(
        inline("top").alias("key", "messages"), "total_messages"
    )
    return key_counts.filter(col("messages") >= col("total_messages") * HOT_KEY_SHARE)


def screen_keys(payloads: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return each payload key with its ``raw_rows`` count and a ``maybe_seen`` flag from a Bloom filter."""
    keys = decode(payloads.select("value"), TRIP_SCHEMA[:1]).filter(isnotnull("key"))
    return might_contain(
        keys.groupBy("key").agg(count("*").alias("raw_rows")),
        "key",
        known_keys,
        "maybe_seen",
    )


def _merge_group() -> Column:
    return pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
