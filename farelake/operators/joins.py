"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

NUM_SALTS = 256
NUM_STREAM_SALTS = 16

# Broadcast threshold. Assumes rows of a few fixed-width columns, so several megabytes in total.
BROADCAST_ROWS = 200_000

# Caps the Bloom filter at 16 MB. The false positive rate stays within about 1% for up to ten million keys.
MAX_FILTER_WORDS = 2**21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on a salted key, distributing each key's ``rows`` over up to ``NUM_SALTS`` tasks by ``salt_by``.

    A row of ``table`` is replicated only to the salts that occur for its key, so rare keys add no overhead. A
    stream's salts are not known in advance, so it uses just ``NUM_STREAM_SALTS`` and every row is replicated to
    all of them. The salt is a hash rather than a random number, so a retried task partitions its rows identically.
    """
    salted = rows.withColumn(
        "_salt",
        pmod(
            xxhash64(salt_by), lit(NUM_STREAM_SALTS if rows.isStreaming else NUM_SALTS)
        ),
    )
    if rows.isStreaming:
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), lit(NUM_STREAM_SALTS - 1)))
        )
    else:
        replicated = salted.select(*on, "_salt").distinct().join(table, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialized lookup table: a broadcast join if it is small enough, otherwise a salted join."""
    if table.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, salt_by, how)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in the materialized ``keys_df``, plus a few false positives, without shuffling them.

    This drops most non-matching rows ahead of an exact join or filter. The keys go into a Bloom filter of
    bounded size, which is broadcast. All of a key's bits are in one word, so a single join checks them.
    """
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    hash_sql = f"xxhash64(`{'`, `'.join(on)}`)"
    word_index = expr(
        f"shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {num_words}"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_in_filter = (col("_word") == word_index) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter), is_in_filter, "left_semi")
