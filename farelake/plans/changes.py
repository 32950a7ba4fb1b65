"""Change data feed for the next promotion, so that gold consumers need not reload whole partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from farelake.operators.joins import salted_join
from farelake.schemas import TRIP_SCHEMA, build_schema
from farelake.sources.folders import Folder
from farelake.sources.layers import ParquetLayer
from farelake.workspace import scratch_space

_COPIES_PER_ARRAY = 10_000


def write_change_feed(
    gold_df: DataFrame,
    silver_df: DataFrame,
    folder: Folder,
    schema: StructType = TRIP_SCHEMA,
) -> ParquetLayer:
    """Write the changes needed to make gold match silver, replacing any existing feed in the folder.

    Within a day, identical rows are matched one to one. Each unmatched row is a ``change``: a delete if it is from
    gold, an insert if it is from silver. If a day and non-null key have exactly one of each, they become an
    update_before and an update_after instead, and both list their ``changed_fields``.
    """
    feed = ParquetLayer(
        folder, build_schema(schema, change=StringType(), changed_fields=StringType())
    )
    fields = schema.fieldNames()
    signed_df = silver_df.select(*fields, "date", lit(1).alias("_surplus")).union(
        gold_df.select(*fields, "date", lit(-1))
    )
    net_counts_df = signed_df.groupBy(*fields, "date").agg(
        F.sum("_surplus").alias("_surplus")
    )
    with scratch_space(folder.spark) as scratch:
        diff_df = scratch.store(net_counts_df.filter("_surplus != 0"))
        joined_df = salted_join(
            diff_df,
            _find_updated_keys(diff_df, fields),
            ["date", "key"],
            struct(*fields),
            "left",
        )

        is_new = col("_surplus") > 0
        is_update = isnotnull("changed_fields")
        update_type = when(is_new, "update_after").otherwise("update_before")
        change_type = (
            when(is_update, update_type).when(is_new, "insert").otherwise("delete")
        )
        feed.replace(
            _replicate_rows(joined_df.withColumn("change", change_type)), feed.days()
        )
    return feed


def _find_updated_keys(diff_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``changed_fields`` for each day and key with exactly one delete and one insert.

    Each task shuffles at most two rows per day and key, even if a placeholder key is heavily skewed.
    """
    net_count = col("_surplus")
    row = struct(*fields)
    versions_df = (
        diff_df.filter(isnotnull("key"))
        .groupBy("date", "key")
        .agg(
            ((F.sum(F.abs(net_count)) == 2) & (F.sum(net_count) == 0)).alias("is_pair"),
            min_by(row, net_count).alias("before"),
            max_by(row, net_count).alias("after"),
        )
    )
    changed_fields = (
        when(~col("before")[name].eqNullSafe(col("after")[name]), name)
        for name in fields
    )
    return versions_df.filter("is_pair").select(
        "date", "key", concat_ws(",", *changed_fields).alias("changed_fields")
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``abs(_surplus)`` times, exploding in two steps to limit the array size."""
    chunks_df = df.withColumn(
        "_left", explode(sequence(F.abs("_surplus"), lit(1), lit(-_COPIES_PER_ARRAY)))
    )
    chunk_size = least("_left", lit(_COPIES_PER_ARRAY)).cast("int")
    return chunks_df.withColumn("_copy", explode(array_repeat(lit(0), chunk_size)))
