"""Record deduplication.

Records are equal when all their typed values are: nulls match, NaNs match and -0.0 equals 0.0.
These operators shuffle on the whole record, never on its key or date alone, and they combine
duplicates before the shuffle, so neither a hot key nor a heavily duplicated record causes skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

from farelake.schemas import TRIP_SCHEMA, TRIP_FIELDS


def deduplicate_per_day(records: DataFrame) -> DataFrame:
    """Deduplicate records within each ``date``. A record that arrived on two days is kept on both."""
    return records.dropDuplicates()


def first_arrivals(
    records: DataFrame, fields: Sequence[str] = TRIP_FIELDS
) -> DataFrame:
    """Return each distinct record with its first ``date``, its ``last_date`` and its number of ``arrivals``."""
    # Dates are fixed-width, so Spark can use hash aggregation; strings would force a sort.
    arrival_date = col("date").cast("date")
    return records.groupBy(*fields).agg(
        F.min(arrival_date).cast("string").alias("date"),
        F.max(arrival_date).cast("string").alias("last_date"),
        count("*").alias("arrivals"),
    )


def exclude_existing(
    candidates: DataFrame, existing: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the candidates that match no existing row on ``fields``.

    An anti-join alone would shuffle all existing rows, so they are first prefiltered to those that
    share a hash with a candidate. Spark broadcasts the hashes if they are under its threshold, so a
    small load only scans the existing rows. A large load is shuffled, with the same result. Pass
    candidates that are cached or materialized, as they are read twice.
    """
    row_hash = xxhash64(*fields).alias("_hash")
    hash_matches = existing.select(*fields, row_hash).join(
        candidates.select(row_hash), "_hash", "left_semi"
    )
    join_conditions = [
        col(f"candidate.{name}").eqNullSafe(col(f"held.{name}")) for name in fields
    ]
    return candidates.alias("candidate").join(
        hash_matches.alias("held"), join_conditions, "left_anti"
    )


def record_digest(schema: StructType = TRIP_SCHEMA) -> Column:
    """Return a SHA-256 digest shared by equal records, for use as a compact key in streaming state."""
    return unhex(
        sha2(to_json(array(*(_canonical_text(field) for field in schema))), 256)
    )


def checksum(fields: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum of a group's records, including duplicates."""
    # xxhash64 skips nulls, so the null flags are hashed too. A decimal sum cannot overflow.
    row_hash = xxhash64(*fields, *map(isnull, fields))
    return struct(
        count("*").alias("rows"), F.sum(row_hash.cast("decimal(28,0)")).alias("hashes")
    )


def _canonical_text(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        return (value + 0.0).cast("string")  # Adding zero normalizes -0.0 to 0.0.
    if isinstance(field.dataType, TimestampType):
        return unix_micros(value).cast("string")
    return value.cast("string")
