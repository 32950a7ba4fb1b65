"""A log-structured index of sparse suffix arrays for incrementally finding long matches in a corpus.

A full suffix array is several times the size of its text. These arrays hold only the suffixes sampled by a
minimizer, about one in fifteen. Every window of ``match_bytes`` selects a suffix based only on its content,
and the first ``seed_bytes`` of that suffix lie within the window. Two equal windows therefore always yield
two indexed suffixes with the same seed, so no match is missed.

Each array is sorted by seed and sharded by seed hash, so a task holds one shard at a time. A new batch gets
its own array, which is scanned against the existing levels shard by shard. Levels with equal batch counts
are merged (Bentley and Saxe, 1980), so n batches leave about log n levels and each suffix is rewritten
about log n times. Suffixes with equal seeds are recorded as matches, then deduplicated to one per seed.
Deduplication also runs before the shuffle, so a heavily repeated passage cannot skew a shard.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, size

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk
from farelake.llm.blocks import (
    BlockShuffle,
    RecordSpec,
    by_document,
    compress,
    decompress,
)
from farelake.llm.frames import doc_id, add_package_to_worker_path, text_or_empty
from farelake.sources.folders import Folder
from farelake.workspace import write_table

# Bytes of text whose suffixes a task sorts at a time; also a good target size for a shard.
SHARD_TEXT_BYTES = 2**23

# Windows are sampled in slices so that all positions, including the last window's bytes, fit in 16 bits.
_SLICE_SIZE = 2**15

_LEVEL_SCHEMA = "shard int, suffixes binary, matches array<struct<seed: long, doc_id: long, start: int>>"


@dataclass(frozen=True)
class MinimizerSampler:
    """Mod-minimizers (Groot Koerkamp and Pibiri, 2024) for windows of ``match_bytes``."""

    match_bytes: int

    def __post_init__(self) -> None:
        if not 6 <= self.match_bytes <= _SLICE_SIZE:
            raise ValueError(f"matches must have from 6 to {_SLICE_SIZE} bytes")

    @property
    def choices(self) -> int:
        """The number of candidate seed positions in a window."""
        return self.match_bytes // 2 - 2

    @property
    def seed_bytes(self) -> int:
        return self.match_bytes - self.choices + 1

    @property
    def suffix_type(self) -> np.dtype:
        return np.dtype(
            [("seed", f"S{self.seed_bytes}"), ("doc_id", "<i8"), ("start", "<i4")]
        )

    def picks(self, chunk: TextChunk) -> np.ndarray:
        """Return sampled positions. Each window selects its minimum-hash n-gram's offset modulo ``choices``."""
        num_ngrams = 2 * self.choices
        ngram_mask = np.uint64(256 ** (self.match_bytes - num_ngrams + 1) - 1)
        padded = np.pad(chunk.data, (0, self.match_bytes + 8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        is_window_start = np.ones(len(chunk.data), bool)
        tail_lengths = np.minimum(np.diff(chunk.offsets), self.match_bytes - 1)
        is_window_start[
            arrays.concat_ranges(chunk.offsets[1:] - tail_lengths, tail_lengths)
        ] = False

        is_sampled = np.zeros(len(padded), bool)
        positions = np.arange(_SLICE_SIZE + num_ngrams, dtype=np.uint32)
        for start in range(0, len(chunk.data), _SLICE_SIZE):
            is_full_window = is_window_start[start : start + _SLICE_SIZE]
            hashes = (
                uint64_view[start : start + len(is_full_window) + num_ngrams - 1]
                & ngram_mask
            ) * arrays.HASH_MULTIPLIER
            indexed_hashes = (hashes >> np.uint64(48)).astype(
                np.uint32
            ) << 16 | positions[: len(hashes)]
            min_positions = _sliding_minimum(indexed_hashes, num_ngrams) & 0xFFFF
            min_positions -= (
                min_positions - positions[: len(min_positions)] >= self.choices
            ) * np.uint32(self.choices)
            min_positions = min_positions[is_full_window]
            is_sampled[start:][
                min_positions[arrays.run_start_mask(min_positions)]
            ] = True
        return np.flatnonzero(is_sampled)


class IndexLevel(NamedTuple):
    """The suffix array covering batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    folder: Folder

    @property
    def batches(self) -> int:
        return self.end - self.first


class SuffixIndex:
    """An index persisted in a folder, which a later run can reopen with the same settings and extend.

    ``shards`` should be roughly the expected final corpus size in bytes divided by ``SHARD_TEXT_BYTES``.
    A level becomes visible only once fully written, so a failed batch can safely be retried.
    Levels superseded by a merge are ignored, and deleted if the folder permits it.
    """

    def __init__(self, folder: Folder, shards: int, match_bytes: int = 50) -> None:
        add_package_to_worker_path(folder.spark)
        name = f"match{match_bytes}-shards{shards}"
        if other_indexes := set(folder.visible_names()) - {name}:
            raise ValueError(
                f"{folder.path} holds an index with other settings: {', '.join(sorted(other_indexes))}"
            )
        self.folder = folder / name
        self.shards = shards
        self.sampling = MinimizerSampler(match_bytes)

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents and record matches within it and against all earlier batches.

        Compaction is deferred until the next batch is added, since only that batch would benefit.
        """
        self._merge_equal_levels()
        sampler = self.sampling
        suffix_type = self.sampling.suffix_type
        levels = self.levels()
        # Matches found within a chunk need no co-location by seed, so they are distributed evenly.
        shuffle = BlockShuffle(
            self.shards,
            suffixes=RecordSpec(suffix_type, _seed_hashes),
            matched=RecordSpec(suffix_type, by_document),
        )

        def sort_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in arrays.iter_chunks(batch["text"], SHARD_TEXT_BYTES):
                    suffixes = _sample_suffixes(
                        chunk, np.asarray(batch["doc_id"][chunk.rows]), sampler
                    )
                    distinct, matched = _deduplicate_and_match_seeds(suffixes)
                    yield from shuffle.pack(
                        suffixes=distinct, matched=matched
                    ).to_batches()

        def scan_shard(key: tuple, runs: pa.Table, stored: pa.Table) -> pa.Table:
            return _merge_and_scan_shard(key[0].as_py(), runs, stored, suffix_type)

        texts = docs.select(
            doc_id(), text_or_empty().cast("binary").alias("text")
        ).dropna()
        runs = shuffle.by_bucket(texts.mapInArrow(sort_chunks, shuffle.schema))
        stored = self._read(levels).select("shard", "suffixes").dropna()
        batch_id = levels[-1].end if levels else 0
        level_df = runs.cogroup(stored.groupBy("shard")).applyInArrow(
            scan_shard, _LEVEL_SCHEMA
        )
        self._write(level_df, batch_id, batch_id + 1)

    def matches(self) -> DataFrame:
        """Return the ``doc_id``, ``start`` and ``seed`` hash of every suffix that shares its seed with another.

        A suffix is listed again for each later batch that it matched.
        """
        return self._read(self.levels()).select(inline("matches"))

    def levels(self) -> list[IndexLevel]:
        """Return the active levels, oldest and largest first."""
        name_matches = filter(
            None,
            (re.fullmatch(r"(\d+)-(\d+)-\w+", name) for name in self.folder.names()),
        )
        candidates = [
            IndexLevel(int(match[1]), int(match[2]), self.folder / match[0])
            for match in name_matches
        ]
        levels = []
        for level in sorted(candidates, key=lambda level: (level.first, -level.end)):
            if (
                level.first == (levels[-1].end if levels else 0)
                and (level.folder / "_COMPLETE").exists()
            ):
                levels.append(level)
        return levels

    def _merge_equal_levels(self) -> None:
        """Compact levels with equal batch counts, running all cascading merges in a single job."""
        levels = self.levels()
        suffix_type = self.sampling.suffix_type
        to_merge = []
        while levels and (
            not to_merge
            or levels[-1].batches == sum(level.batches for level in to_merge)
        ):
            to_merge.insert(0, levels.pop())
        if len(to_merge) < 2:
            return

        def merge_shard(shard: pa.Table) -> pa.Table:
            suffixes = _sort_by_seed(
                decompress(shard["suffixes"].to_pylist(), suffix_type)
            )
            return pa.table(
                {"shard": shard["shard"][:1], "suffixes": [compress(suffixes)]}
            )

        levels_df = self._read(to_merge)
        shards = levels_df.select("shard", "suffixes").dropna()
        merged = shards.groupBy("shard").applyInArrow(merge_shard, shards.schema)
        matches = levels_df.select("shard", "matches").filter(size("matches") > 0)
        self._write(
            merged.unionByName(matches, allowMissingColumns=True),
            to_merge[0].first,
            to_merge[-1].end,
        )
        if self.folder.remover:
            self.folder.remove([level.folder for level in to_merge])

    def _read(self, levels: Sequence[IndexLevel]) -> DataFrame:
        return self.folder.spark.read.schema(_LEVEL_SCHEMA).parquet(
            *(level.folder.path for level in levels)
        )

    def _write(self, df: DataFrame, first: int, end: int) -> None:
        folder = self.folder / f"{first}-{end}-{uuid.uuid4().hex}"
        write_table(df, folder)
        (folder / "_COMPLETE").touch()


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _sort_by_seed(suffixes: np.ndarray) -> np.ndarray:
    """Sort suffixes by seed. The stable sort detects presorted runs, so it merges arrays in linear time."""
    return suffixes.take(
        np.argsort(np.ascontiguousarray(suffixes["seed"]), kind="stable")
    )


def _seed_hashes(suffixes: np.ndarray) -> np.ndarray:
    seeds = np.ascontiguousarray(suffixes["seed"])
    return arrays.hash_rows(seeds.view(np.uint8).reshape(-1, seeds.itemsize))


def _deduplicate_and_match_seeds(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted and deduplicated by seed, and all suffixes with a duplicated seed."""
    suffixes = _sort_by_seed(suffixes)
    is_run_start = arrays.run_start_mask(suffixes["seed"])
    return suffixes.compress(is_run_start), suffixes.compress(
        arrays.duplicate_run_mask(is_run_start)
    )


def _sample_suffixes(
    chunk: TextChunk, doc_ids: np.ndarray, sampler: MinimizerSampler
) -> np.ndarray:
    positions = sampler.picks(chunk)
    doc_indices = arrays.segment_ids(np.searchsorted(positions, chunk.offsets))
    seeds = sliding_window_view(
        np.pad(chunk.data, (0, sampler.seed_bytes)), sampler.seed_bytes
    )[positions]
    suffixes = np.empty(len(positions), sampler.suffix_type)
    suffixes["seed"] = seeds.view(sampler.suffix_type["seed"]).ravel()
    suffixes["doc_id"], suffixes["start"] = (
        doc_ids[doc_indices],
        positions - chunk.offsets[doc_indices],
    )
    return suffixes


def _merge_and_scan_shard(
    shard: int, runs: pa.Table, stored: pa.Table, suffix_type: np.dtype
) -> pa.Table:
    """Merge a batch's sorted runs into one array, then merge-join it with each stored level on seed."""
    new_suffixes, batch_matches = _deduplicate_and_match_seeds(
        decompress(runs["suffixes"].to_pylist(), suffix_type)
    )
    matched = [batch_matches, decompress(runs["matched"].to_pylist(), suffix_type)]
    for block in stored["suffixes"]:
        level = decompress([block.as_py()], suffix_type)
        seeds = np.concatenate([level["seed"], new_suffixes["seed"]])
        sort_order = np.argsort(seeds, kind="stable")
        duplicate_positions = np.flatnonzero(~arrays.run_start_mask(seeds[sort_order]))
        matched_indices = sort_order[duplicate_positions] - len(level)
        matched += [
            level.take(sort_order[duplicate_positions - 1]),
            new_suffixes.take(matched_indices),
        ]
        new_suffixes = np.delete(new_suffixes, matched_indices)

    matched = np.concatenate(matched)
    matched = matched.take(np.lexsort((matched["start"], matched["doc_id"])))
    match_structs = arrays.struct_array(
        seed=_seed_hashes(matched).view(np.int64),
        doc_id=matched["doc_id"],
        start=matched["start"],
    )
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "suffixes": [compress(new_suffixes)],
    }
    return pa.table(
        columns
        | {"matches": arrays.list_array(match_structs, np.array([0, len(matched)]))}
    )
