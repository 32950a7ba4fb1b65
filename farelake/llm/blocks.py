"""Shuffle large numbers of small records as compressed blocks, which Spark moves far faster than rows.

With a million buckets, writing one block per bucket would leave a task with about one record per block.
Instead, each task writes at most ``FAN_OUT`` blocks, each covering a range of buckets, and later shuffles split
the ranges further, like the passes of a radix sort. One shuffle supports a thousand buckets and three a billion.
"""

from collections.abc import Callable, Iterable, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, spark_partition_id

from farelake.llm import arrays

FAN_OUT = 1024


class RecordSpec(NamedTuple):
    """A record dtype and its partition function. A record's bucket is its integer ``route`` modulo the bucket count."""

    dtype: np.dtype
    route: Callable[[np.ndarray], np.ndarray]


class BlockShuffle:
    """Shuffles records of the named types into buckets. Tasks ``pack`` them into rows that match ``schema``."""

    def __init__(self, num_buckets: int, **record_specs: RecordSpec) -> None:
        self.schema = ", ".join(
            ["bucket int", *(f"{name} binary" for name in record_specs)]
        )
        self._buckets = num_buckets
        self._cargo = record_specs
        self._widths = _range_widths(num_buckets)

    def pack(self, **records: np.ndarray) -> pa.Table:
        return self._packed(records, self._widths[0])

    def unpack(self, blocks: pa.Table, name: str) -> np.ndarray:
        return decompress(blocks[name].to_pylist(), self._cargo[name].dtype)

    def by_bucket(self, blocks: DataFrame) -> GroupedData:
        """Group packed blocks so that each group holds all the records of one bucket.

        A range of n buckets is salted with n ``lane`` values, so each intermediate group is about the size of a
        bucket. The salt is derived from the block's source partition id, so it is stable across task retries.
        """
        blocks = blocks.withColumn("lane", spark_partition_id())
        for width, next_width in zip(self._widths, self._widths[1:]):
            blocks = self._narrowed(
                blocks.withColumn("lane", col("lane") % width), next_width
            )
        return blocks.drop("lane").groupBy("bucket")

    def _narrowed(self, blocks: DataFrame, width: int) -> DataFrame:
        def repack(group: pa.Table) -> pa.Table:
            packed = self._packed(
                {name: self.unpack(group, name) for name in self._cargo}, width
            )
            return packed.append_column(
                "lane", pa.repeat(group["lane"][0], len(packed))
            )

        return blocks.groupBy("bucket", "lane").applyInArrow(
            repack, f"{self.schema}, lane int"
        )

    def _packed(self, records: Mapping[str, np.ndarray], width: int) -> pa.Table:
        """Pack the records into one row per non-empty range of ``width`` buckets."""
        blocks_by_type = {
            name: _compress_by(
                records[name], spec.route(records[name]) % self._buckets // width
            )
            for name, spec in self._cargo.items()
        }
        range_ids = sorted(set().union(*blocks_by_type.values()))
        columns = {
            name: pa.array(list(map(blocks.get, range_ids)), pa.binary())
            for name, blocks in blocks_by_type.items()
        }
        return pa.table({"bucket": pa.array(range_ids, pa.int32()), **columns})


def by_document(records: np.ndarray) -> np.ndarray:
    """Hash ``doc_id`` to evenly distribute records that do not need to be co-located."""
    return arrays.combine_hashes([records["doc_id"].astype(np.uint64)])


def compress(records: np.ndarray) -> bytes:
    """Compress structured records into one block with a columnar layout."""
    return zstandard.compress(
        b"".join(records[name].tobytes() for name in records.dtype.names), 1
    )


def decompress(blocks: Iterable[bytes | None], dtype: np.dtype) -> np.ndarray:
    """Decompress the blocks and concatenate their records in order."""
    buffers = [zstandard.decompress(block) for block in blocks if block is not None]
    offsets = arrays.lengths_to_offsets(
        np.array([len(buffer) // dtype.itemsize for buffer in buffers], np.int64)
    )
    records = np.empty(offsets[-1], dtype)
    for buffer, start, end in zip(buffers, offsets, offsets[1:]):
        for name, (field_dtype, field_offset) in dtype.fields.items():
            records[name][start:end] = np.frombuffer(
                buffer, field_dtype, end - start, field_offset * (end - start)
            )
    return records


def _range_widths(num_buckets: int) -> list[int]:
    """Return the number of buckets per block in each shuffle. The fan-out is constant and the last width is 1."""
    num_shuffles = next(n for n in count(1) if FAN_OUT**n >= num_buckets)
    fan_out = next(n for n in count(1) if n**num_shuffles >= num_buckets)
    return [fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _compress_by(records: np.ndarray, keys: np.ndarray) -> dict[int, bytes]:
    """Compress one block per key, preserving record order. Keys are below ``FAN_OUT``, so a 16-bit sort is safe."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    offsets = arrays.run_offsets(arrays.run_start_mask(keys[order]))
    groups = (order[start:end] for start, end in zip(offsets, offsets[1:]))
    return {
        int(keys[indices[0]]): compress(records.take(indices)) for indices in groups
    }
