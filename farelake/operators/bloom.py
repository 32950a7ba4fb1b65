"""A Bloom filter stored as a table, so that it never has to fit in one process.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key hashes to one block, which is
one row of eight 64-bit words, and sets one bit in each word. Building it is an aggregation, and
probing it is a join on the block index.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Twelve bits per key give a false positive rate of about 0.4%.
BITS_PER_KEY = 12

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def build_filter(df: DataFrame, key_col: str) -> DataFrame:
    """Build a Bloom filter from a column's non-null values. Every row also records the number of ``blocks``."""
    non_null_df = df.filter(isnotnull(key_col))
    approx_key_count = non_null_df.agg(approx_count_distinct(key_col)).first()[0]
    num_blocks = max(1, math.ceil(approx_key_count * BITS_PER_KEY / _BLOCK_BITS))
    word_aggs = [bit_or(_bit_mask(key_col, word)).alias(word) for word in _WORD_COLUMNS]
    return non_null_df.groupBy(_block_index(key_col, num_blocks)).agg(
        lit(num_blocks).cast("long").alias("blocks"), *word_aggs
    )


def might_contain(
    df: DataFrame, key_col: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``: true for every key in a materialized filter, and for a few false positives."""
    first_block = bloom_filter.select("blocks").first()
    probe_df = df.select(
        "*", _block_index(key_col, first_block.blocks if first_block else 1)
    )
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(key_col, word)) != 0 for word in _WORD_COLUMNS),
    )
    is_match = coalesce(all_bits_set, lit(False))
    return probe_df.join(bloom_filter, "block", "left").select(
        *df.columns, is_match.alias(output_col)
    )


def _block_index(key_col: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_blocks)).alias("block")


def _bit_mask(key_col: str, word_col: str) -> Column:
    """Return the key's single-bit mask for a word. Each word uses its own six bits of a second hash."""
    bit_index = shiftright(
        xxhash64(key_col, lit(1)), 6 * _WORD_COLUMNS.index(word_col)
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))
