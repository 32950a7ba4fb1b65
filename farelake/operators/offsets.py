"""Compare a topic's offsets with a consumer's saved offsets.

Topic partitions can be heavily skewed, so nothing here sorts a whole partition in one task.
Offsets are unique within a partition, so a bucket of ``OFFSET_BUCKET_SIZE`` offsets (the ``stretch`` column)
holds at most that many messages. Windows run within buckets, and then over one summary row per bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    max_by,
    min_by,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import LongType

from farelake.schemas import build_schema
from farelake.workspace import materialize

OFFSET_BUCKET_BITS = 16
OFFSET_BUCKET_SIZE = 2**OFFSET_BUCKET_BITS

# The offset range that a micro-batch reads from a partition: first_offset inclusive, next_offset exclusive.
OFFSET_RANGE_SCHEMA = build_schema(
    micro_batch=LongType(),
    partition_id=LongType(),
    first_offset=LongType(),
    next_offset=LongType(),
)


def get_committed_offsets(saved_offsets: DataFrame) -> DataFrame:
    """Return each partition's ``committed_offset``, up to which committed micro-batches have read, or null."""
    committed_offset = when(col("is_committed"), col("next_offset"))
    return saved_offsets.groupBy("partition_id").agg(
        F.max(committed_offset).alias("committed_offset")
    )


def filter_pending_messages(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Return the messages that the consumer has not committed, from a batch or streaming DataFrame."""
    return (
        _with_committed_offset(messages, saved_offsets)
        .filter(_is_pending())
        .select(*messages.columns)
    )


def filter_consumed_messages(
    messages: DataFrame, saved_offsets: DataFrame
) -> DataFrame:
    """Return the messages that a committed micro-batch has read."""
    return (
        _with_committed_offset(messages, saved_offsets)
        .filter(~_is_pending())
        .select(*messages.columns)
    )


def plan_offset_ranges(messages: DataFrame, max_batch_size: int) -> DataFrame:
    """Split messages into consecutive micro-batches of at most ``max_batch_size``, as ``OFFSET_RANGE_SCHEMA`` rows.

    Messages are counted in offset bins one sixteenth as wide as that limit, and only those counts are sorted.
    """
    bin_size = max(1, max_batch_size // 16)
    bins = messages.groupBy(
        "partition_id", expr(f"msg_offset - pmod(msg_offset, {bin_size})").alias("step")
    ).agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    preceding_count = F.sum("messages").over(
        Window.orderBy("partition_id", "step")
    ) - col("messages")
    batch_id = expr(f"before div {max_batch_size - bin_size + 1}").alias("micro_batch")
    by_batch = bins.withColumn("before", preceding_count).groupBy(
        batch_id, "partition_id"
    )
    return by_batch.agg(
        F.min("first").alias("first_offset"), (F.max("last") + 1).alias("next_offset")
    )


def filter_by_offset_ranges(messages: DataFrame, offset_ranges: DataFrame) -> DataFrame:
    """Return the messages within one micro-batch's offset ranges. Expects at most one range per partition.

    The first and last range are also applied as a pushdown predicate, so the scan can skip row groups.
    """
    first, last = offset_ranges.agg(
        *(agg_fn(struct(*OFFSET_RANGE_SCHEMA.names)) for agg_fn in (F.min, F.max))
    ).first()
    partition = col("partition_id")
    offset = col("msg_offset")
    start_filter = (partition > first.partition_id) | (
        partition == first.partition_id
    ) & (offset >= first.first_offset)
    end_filter = (partition < last.partition_id) | (partition == last.partition_id) & (
        offset < last.next_offset
    )
    joined = messages.filter(start_filter & end_filter).join(
        broadcast(offset_ranges), "partition_id"
    )
    return joined.filter(
        "first_offset <= msg_offset AND msg_offset < next_offset"
    ).select(*messages.columns)


def lag_per_partition(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Compute consumer lag per partition. Offsets have gaps, so pending messages are counted, not derived."""
    is_pending = _is_pending()
    backlog = (
        _with_committed_offset(messages, saved_offsets)
        .groupBy("partition_id")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_pending).alias("pending_messages"),
            F.sum(when(is_pending, octet_length("value"))).alias("pending_bytes"),
            F.min(when(is_pending, col("msg_time"))).alias("oldest_pending"),
        )
    )
    all_partitions = get_committed_offsets(saved_offsets).join(
        backlog, "partition_id", "full"
    )
    return all_partitions.fillna(0, ["pending_messages", "pending_bytes"])


def missing_offsets(messages: DataFrame) -> DataFrame:
    """Return each offset gap between consecutive messages, with the timestamps of those messages."""
    bucketed = messages.select(
        "partition_id", _offset_bucket("msg_offset"), "msg_offset", "msg_time"
    )
    message = struct("msg_offset", "msg_time")

    offset_window = Window.partitionBy("partition_id", "stretch").orderBy("msg_offset")
    in_bucket_pairs = bucketed.select(
        "partition_id",
        lag(message).over(offset_window).alias("before"),
        message.alias("after"),
    )

    bucket_bounds = bucketed.groupBy("partition_id", "stretch").agg(
        struct(F.min("msg_offset"), min_by("msg_time", "msg_offset")).alias("first"),
        struct(F.max("msg_offset"), max_by("msg_time", "msg_offset")).alias("last"),
    )
    bucket_window = Window.partitionBy("partition_id").orderBy("stretch")
    cross_bucket_pairs = bucket_bounds.select(
        "partition_id", lag("last").over(bucket_window), "first"
    )

    offset_before = col("before.msg_offset")
    offset_after = col("after.msg_offset")
    return (
        in_bucket_pairs.union(cross_bucket_pairs)
        .filter(offset_after - offset_before > 1)
        .select(
            "partition_id",
            (offset_before + 1).alias("first_missing"),
            (offset_after - 1).alias("last_missing"),
            (offset_after - offset_before - 1).alias("missing"),
            col("before.msg_time").alias("time_before"),
            col("after.msg_time").alias("time_after"),
        )
    )


def with_key_sequence(messages: DataFrame) -> DataFrame:
    """Add ``key_seq``, each keyed message's 1-based sequence number within its partition and key, in offset order."""
    group_cols = ["partition_id", "key"]
    bucketed = messages.select("*", _offset_bucket("msg_offset"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("stretch")
    ) - col("count")
    bucket_starts = (
        bucketed.groupBy(*group_cols, "stretch")
        .count()
        .select(*group_cols, "stretch", preceding_count.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(*group_cols, "stretch").orderBy("msg_offset")
    )
    key_seq = (col("earlier") + rank_in_bucket).alias("key_seq")
    return bucketed.join(bucket_starts, [*group_cols, "stretch"]).select(
        *messages.columns, key_seq
    )


def with_consuming_batch(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    """Add the ``micro_batch`` and ``batch_time`` of the first commit past each message's offset, or nulls.

    This is an as-of join. Commits and messages are merged by offset, and each message is matched to
    the next commit in its bucket, or else to the first commit in a later bucket.
    """
    commits = saved_offsets.filter("is_committed").select(
        "partition_id",
        (col("next_offset") - 1).alias("msg_offset"),
        struct("next_offset", "micro_batch", "batch_time").alias("commit"),
    )
    # An idle partition repeats its offset in every micro-batch; keep the first, which read the messages.
    commits = commits.groupBy("partition_id", "msg_offset").agg(
        F.min("commit").alias("commit")
    )
    merged = messages.unionByName(commits, allowMissingColumns=True).select(
        "*", _offset_bucket("msg_offset")
    )

    later_buckets_window = (
        Window.partitionBy("partition_id")
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_commits = merged.groupBy("partition_id", "stretch").agg(
        F.min("commit").alias("commit")
    )
    backfilled_commits = first_commits.withColumns(
        {
            "commit": F.min("commit").over(later_buckets_window),
            "msg_offset": col("stretch") * OFFSET_BUCKET_SIZE
            + (OFFSET_BUCKET_SIZE - 1),
        }
    ).filter(isnotnull("commit"))

    as_of_window = Window.partitionBy("partition_id", "stretch").orderBy(
        desc("msg_offset")
    )
    return (
        merged.unionByName(backfilled_commits, allowMissingColumns=True)
        .withColumn("nearest", F.min("commit").over(as_of_window))
        .filter(isnull("commit"))
        .select(*messages.columns, "nearest.micro_batch", "nearest.batch_time")
    )


def _with_committed_offset(messages: DataFrame, saved_offsets: DataFrame) -> DataFrame:
    committed_offsets = materialize(get_committed_offsets(saved_offsets))
    return messages.join(
        broadcast(committed_offsets), "partition_id", "left"
    )  # Broadcasts one row per partition.


def _is_pending() -> Column:
    return isnull("committed_offset") | (col("msg_offset") >= col("committed_offset"))


def _offset_bucket(offset_col: str) -> Column:
    return shiftright(offset_col, OFFSET_BUCKET_BITS).alias("stretch")
