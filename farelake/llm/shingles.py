"""Build each text's word shingle set, ordered by ascending corpus frequency.

Counting dominates the cost of a similarity join, since there is about one shingle per word. Texts are
hash-partitioned into shards, each shard pre-aggregates its shingle counts, and the partial counts are summed
by bucket. A frequent shingle therefore costs one count per shard, keyed within its bucket by four bytes of
its hash. Buckets return totals only for shingles seen more than once. A key collision inflates the
frequencies of both shingles, which affects their order but not the similarity scores.
"""

from dataclasses import replace
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk
from farelake.llm.blocks import BlockShuffle, RecordSpec
from farelake.llm.frames import shard_count
from farelake.workspace import ScratchSpace, scratch_space

_SHARD_BYTES = 6 * 2**20

# A token packs a log-scale frequency class (six per doubling) above this many bits of the shingle hash.
_HASH_BITS = 55
_CLASSES_PER_DOUBLING = 6

_COUNT_DTYPE = np.dtype(
    [("shard", "<i4"), ("bucket", "<i4"), ("key", "<u4"), ("count", "<i4")]
)
_SHINGLE_SET_SCHEMA = "id long, size long, centrality double, tokens array<long>"


def build_ordered_sets(
    texts: DataFrame, shingle_words: int, min_shared_percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Build and store shingle sets for distinct texts with columns ``id``, ``text`` and ``bytes`` (text size).

    ``size`` is the number of shingles in a set. ``tokens`` encodes the shingles shared with other texts, in
    ascending frequency order; unique shingles would sort first and are omitted because they cannot match.
    A set that shares less than ``min_shared_percent`` of its shingles gets no tokens. ``centrality`` is the
    mean log frequency; among near-duplicates it is highest for the text most similar to all the others.
    """
    spark = texts.sparkSession
    num_shards = shard_count(spark, texts.agg(F.sum("bytes")).first()[0], _SHARD_BYTES)
    shard_col = pmod(xxhash64("id"), lit(num_shards)).cast("int").alias("shard")
    by_shard = texts.select(shard_col, "id", "text").groupBy("shard")
    count_shuffle, total_shuffle = (
        BlockShuffle(num_shards, tallies=RecordSpec(_COUNT_DTYPE, itemgetter(field)))
        for field in ("bucket", "shard")
    )

    def count_shingles(shard: pa.Table) -> pa.Table:
        keys = np.sort(
            _pack_count_keys(
                compute_shingle_sets(shard["text"], shingle_words)[0], num_shards
            )
        )
        bounds = arrays.run_offsets(arrays.run_start_mask(keys))
        return count_shuffle.pack(
            tallies=_build_count_records(
                shard["shard"][0].as_py(), keys[bounds[:-1]], np.diff(bounds)
            )
        )

    def sum_counts(bucket: pa.Table) -> pa.Table:
        return total_shuffle.pack(
            tallies=_sum_repeated_key_counts(count_shuffle.unpack(bucket, "tallies"))
        )

    def order_shingles(shard: pa.Table, total_blocks: pa.Table) -> pa.Table:
        hashes, offsets = compute_shingle_sets(shard["text"], shingle_words)
        totals = total_shuffle.unpack(total_blocks, "tallies")
        keys = totals["bucket"].astype(np.int64) << 32 | totals["key"]
        counts = totals["count"]
        indices = np.asarray(
            pc.index_in(_pack_count_keys(hashes, num_shards), pa.array(keys)).fill_null(
                -1
            )
        )
        return _order_by_frequency(
            shard["id"],
            hashes,
            offsets,
            np.append(counts, 1)[indices],
            min_shared_percent,
        )

    with scratch_space(spark) as local_scratch:
        totals_df = local_scratch.store(
            count_shuffle.by_bucket(
                by_shard.applyInArrow(count_shingles, count_shuffle.schema)
            ).applyInArrow(sum_counts, total_shuffle.schema)
        )
        return scratch.store(
            by_shard.cogroup(total_shuffle.by_bucket(totals_df)).applyInArrow(
                order_shingles, _SHINGLE_SET_SCHEMA
            )
        )


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array, along with per-text offsets."""
    shingle_sets = [np.empty(0, np.uint64)]
    for chunk in arrays.iter_chunks(texts, _SHARD_BYTES // 2):
        for hashes in _shingle_hashes(chunk, shingle_words):
            hashes = np.sort(hashes)
            shingle_sets.append(hashes[arrays.run_start_mask(hashes)])
    return np.concatenate(shingle_sets), np.cumsum(
        [len(hashes) for hashes in shingle_sets]
    )


def _shingle_hashes(chunk: TextChunk, shingle_words: int) -> list[np.ndarray]:
    """Hash each text's shingles, padding with empty words so that a short text still yields one shingle."""
    lowercased = chunk.data | (chunk.data - np.uint8(ord("A")) < 26) * np.uint8(32)
    words, word_offsets = replace(chunk, data=lowercased).words()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    padded = np.insert(
        word_hashes[np.asarray(words.indices)],
        np.repeat(word_offsets[1:], shingle_words),
        0,
    )
    hashes = arrays.combine_hashes(
        padded[shift : len(padded) - shingle_words + shift]
        for shift in range(shingle_words)
    )
    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + shingle_words * np.arange(len(chunk))
    ends = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [hashes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _pack_count_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Build keys by scaling each hash's high 32 bits down to a bucket ID and keeping its low 32 bits."""
    low_mask = np.uint64(2**32 - 1)
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_buckets) & ~low_mask
        | hashes & low_mask
    ).view(np.int64)


def _build_count_records(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    records = np.empty(len(keys), _COUNT_DTYPE)
    records["shard"], records["bucket"], records["key"], records["count"] = (
        shard,
        keys >> 32,
        keys,
        counts,
    )
    return records


def _sum_repeated_key_counts(records: np.ndarray) -> np.ndarray:
    """Replace a bucket's partial counts with corpus totals and keep the records whose total exceeds one."""
    indexed_keys = np.sort(
        records["key"].astype(np.int64) << 32 | np.arange(len(records))
    )
    order = indexed_keys & (2**32 - 1)
    bounds = arrays.run_offsets(arrays.run_start_mask(indexed_keys >> 32))
    totals = np.minimum(arrays.segment_sums(records["count"][order], bounds), 2**31 - 1)
    summed = records.copy()
    summed["count"][order] = np.repeat(totals, np.diff(bounds))
    return summed.compress(summed["count"] > 1)


def _order_by_frequency(
    ids: pa.ChunkedArray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    min_shared_percent: int,
) -> pa.Table:
    shared = np.flatnonzero(frequencies > 1)
    bounds = np.searchsorted(shared, offsets)
    sizes = np.diff(offsets)
    freq_classes = (np.log2(frequencies[shared]) * _CLASSES_PER_DOUBLING).astype(
        np.int64
    )
    tokens = freq_classes << _HASH_BITS | (
        hashes[shared] >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    lengths = np.diff(bounds) * (100 * np.diff(bounds) >= min_shared_percent * sizes)
    sorted_tokens = [
        np.sort(tokens[start : start + length])
        for start, length in zip(bounds, lengths)
        if length
    ]
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "centrality": arrays.segment_sums(freq_classes, bounds)
            / np.maximum(sizes, 1)
            / _CLASSES_PER_DOUBLING,
            "tokens": arrays.list_array(
                np.concatenate([tokens[:0], *sorted_tokens]),
                arrays.lengths_to_offsets(lengths),
            ),
        }
    )
