"""Exact substring deduplication: remove passages that also occur in an earlier document.

A ``SuffixIndex`` finds suffixes that share a seed. Only the text around those seeds can be duplicated, so it
is extracted as snippets and shuffled by seed to a single task, which extends the matches by comparing bytes.
Results never rely on passage hashes.

Two optimizations limit task size under skew. Identical snippets are deduplicated before the shuffle. For hot
seeds, shared by very many suffixes, each window becomes its own snippet and is partitioned by its full
content instead of by seed.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    percentile_approx,
    size,
    sort_array,
    when,
)

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk
from farelake.llm.blocks import BlockShuffle, RecordSpec, by_document
from farelake.llm.frames import (
    doc_id,
    shard_count,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.suffix_index import SHARD_TEXT_BYTES, MinimizerSampler, SuffixIndex
from farelake.operators.joins import lookup_join
from farelake.workspace import ScratchSpace, materialize, scratch_space

# Seeds shared by at least this many suffixes are hot keys, so their snippets are spread across tasks.
CROWDED_SEED = 20_000

_SNIPPET_BATCH_SIZE = 2**17
_SNIPPETS_PER_BUCKET = 2**19
_COMPARISON_BATCH_SIZE = 2**12
_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("length", "<i4")]
)


def remove_repeated_passages(
    docs: DataFrame, match_bytes: int = 50, batches: int = 4
) -> DataFrame:
    """Remove ``text`` passages of at least ``match_bytes`` that also occur in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed spans as half-open UTF-8 byte ranges, and ``kept_bytes``,
    the remaining bytes concatenated. The latter is binary because a match can end mid-character. Passages are
    matched against the original input, never cross document boundaries, and may overlap. The corpus is indexed
    in ``batches`` id ranges; the batch count affects performance but not the result.

    Null text is treated as empty. Rows with a null id are skipped and rows with the same id are not compared
    with each other, so repeats within a document are kept and duplicate rows get identical results. Texts are
    compared in full, so memory usage scales with the longest. Returns one row per input row, and none for empty
    input. Existing columns with the output names are overwritten; other columns are unchanged.
    """
    spark = docs.sparkSession
    quantiles = percentile_approx(doc_id(), [i / batches for i in range(batches)])
    total_bytes, batch_start_ids = docs.agg(
        F.sum(octet_length(text_or_empty())), quantiles
    ).first()
    with scratch_space(spark) as scratch:
        index = SuffixIndex(
            scratch.folder / "index",
            shard_count(spark, total_bytes, SHARD_TEXT_BYTES),
            match_bytes,
        )
        for batch_filter in _id_range_filters(sorted(set(batch_start_ids or []))[1:]):
            index.add(docs.filter(batch_filter))
        seeds = _seeds_by_document(index, scratch)
        scratch.folder.remove([index.folder])
        return _remove_spans(docs, _repeated_spans(docs, seeds, index.sampling))


def remove_indexed_passages(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Like ``remove_repeated_passages``, but use a persistent index that holds every batch of a growing corpus."""
    with scratch_space(docs.sparkSession) as scratch:
        return _remove_spans(
            docs,
            _repeated_spans(docs, _seeds_by_document(index, scratch), index.sampling),
        )


def _id_range_filters(boundaries: list[int]) -> Iterator[Column]:
    """Yield a ``doc_id`` range filter per batch, so predicate pushdown can skip the files of other batches."""
    for i in range(len(boundaries) + 1):
        lower = [col("doc_id") >= boundary for boundary in boundaries[:i][-1:]]
        upper = [col("doc_id") < boundary for boundary in boundaries[i:][:1]]
        yield reduce(and_, lower + upper, lit(True))


def _text_version() -> Column:
    """Hash the text to distinguish different texts with the same id."""
    return F.hash(text_or_empty()).alias("version")


def _seeds_by_document(index: SuffixIndex, scratch: ScratchSpace) -> DataFrame:
    """Collect the start offsets of shared seeds per ``doc_id``, split into hot (``crowded``) and ``ordinary``."""
    matches = index.matches()
    hot_seeds = scratch.store(
        matches.groupBy("seed").count().filter(col("count") >= CROWDED_SEED)
    )
    is_hot = col("count").isNotNull()
    matches_by_doc = lookup_join(
        matches, hot_seeds, ["seed"], "doc_id", "left"
    ).groupBy("doc_id")
    return scratch.store(
        matches_by_doc.agg(
            sort_array(collect_list(when(~is_hot, col("start")))).alias("ordinary"),
            sort_array(collect_list(when(is_hot, col("start")))).alias("crowded"),
        )
    )


def _repeated_spans(
    docs: DataFrame, seeds: DataFrame, sampler: MinimizerSampler
) -> DataFrame:
    """Return ``starts`` and ``ends`` of spans that occur in an earlier document, per ``doc_id`` and ``version``."""
    snippet_count = seeds.agg(
        F.sum(size("ordinary") + sampler.choices * size("crowded").cast("long"))
    ).first()[0]
    # Snippets are bucketed by route. Spans are already confirmed duplicates, so any bucket can pass them through.
    shuffle = BlockShuffle(
        shard_count(docs.sparkSession, snippet_count, _SNIPPETS_PER_BUCKET),
        snippets=RecordSpec(_snippet_dtype(sampler), itemgetter("route")),
        spans=RecordSpec(_SPAN_DTYPE, by_document),
    )

    def pack_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.iter_chunks(batch["text"], SHARD_TEXT_BYTES):
                for snippets in _extract_snippets(chunk, batch[chunk.rows], sampler):
                    originals, duplicate_spans = _split_exact_duplicates(snippets)
                    yield from shuffle.pack(
                        snippets=_collapse_repeats(originals, sampler.match_bytes),
                        spans=duplicate_spans,
                    ).to_batches()

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        spans = [shuffle.unpack(bucket, "spans")]
        for snippets in _batch_by_route(shuffle.unpack(bucket, "snippets")):
            originals, duplicate_spans = _split_exact_duplicates(snippets)
            spans += [
                duplicate_spans,
                _find_overlap_spans(originals, sampler.match_bytes),
            ]
        return pa.table(
            {
                name: np.concatenate([part[name] for part in spans])
                for name in _SPAN_DTYPE.names
            }
        )

    texts = docs.select(
        doc_id(), _text_version(), text_or_empty().cast("binary").alias("text")
    )
    blocks = texts.join(seeds, "doc_id").mapInArrow(pack_snippets, shuffle.schema)
    spans = shuffle.by_bucket(blocks).applyInArrow(
        find_duplicate_spans, "doc_id long, version int, start int, length int"
    )
    span_bounds = collect_list("start").alias("starts"), collect_list(
        col("start") + col("length")
    ).alias("ends")
    return materialize(spans.groupBy("doc_id", "version").agg(*span_bounds))


def _remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    @arrow_udf("kept binary, spans array<struct<start: int, end: int>>")
    def strip_spans(
        texts: pa.Array, all_starts: pa.Array, all_ends: pa.Array
    ) -> pa.Array:
        kept_bytes, removed_spans = [], []
        for text, starts, ends in zip(
            texts, all_starts.to_numpy(False), all_ends.to_numpy(False)
        ):
            starts, ends = (
                ([], [])
                if starts is None
                else map(np.ndarray.tolist, arrays.union_of_spans(starts, ends))
            )
            content = text.as_py()
            kept_bytes.append(
                content
                and b"".join(
                    content[start:end]
                    for start, end in zip([0, *ends], [*starts, None])
                )
            )
            removed_spans.append(list(zip(starts, ends)))
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        return arrays.struct_array(
            kept=pa.array(kept_bytes, texts.type),
            spans=pa.array(removed_spans, pa.list_(span_type)),
        )

    rows = wrap_rows(docs, doc_id=doc_id(), version=_text_version()).join(
        spans, ["doc_id", "version"], "left"
    )
    content = coalesce(col("row.text").cast("string"), lit("")).cast("binary")
    rows = rows.withColumn(
        "cut", strip_spans(when(col("starts").isNotNull(), content), "starts", "ends")
    )
    return unwrap_rows(
        rows, removed_spans=col("cut.spans"), kept_bytes=coalesce("cut.kept", content)
    )


def _snippet_dtype(sampler: MinimizerSampler) -> np.dtype:
    """Return the structured dtype of a snippet record.

    ``route`` is the partition key, equal for snippets that could share a window. ``content`` ends with a sentinel
    byte followed by zero padding. ``length`` exceeds the content length when a snippet represents a run of repeats.
    """
    return np.dtype(
        [
            ("content", f"S{sampler.match_bytes + sampler.choices}"),
            ("route", "<u4"),
            *_SPAN_DTYPE.descr,
        ]
    )


def _extract_snippets(
    chunk: TextChunk, rows: pa.RecordBatch, sampler: MinimizerSampler
) -> Iterator[np.ndarray]:
    """Extract one snippet covering all windows around each ordinary seed, and one per window for hot seeds."""
    snippet_dtype = _snippet_dtype(sampler)
    width = snippet_dtype["content"].itemsize
    byte_windows = sliding_window_view(np.pad(chunk.data, (0, width)), width)

    def get_seed_contexts(column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seeds, offsets = arrays.list_parts(rows[column])
        doc_indices = arrays.segment_ids(offsets)
        seeds = seeds + chunk.offsets[doc_indices]
        starts = np.maximum(seeds - sampler.choices + 1, chunk.offsets[doc_indices])
        lengths = (
            np.minimum(seeds + sampler.match_bytes, chunk.offsets[doc_indices + 1])
            - starts
        )
        keep_mask = (lengths >= sampler.match_bytes) & (
            arrays.run_start_mask(seeds) | arrays.run_start_mask(doc_indices)
        )
        return seeds[keep_mask], starts[keep_mask], lengths[keep_mask]

    def build_snippets(
        key_starts: np.ndarray, key_bytes: int, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        for offset in range(0, len(starts), _SNIPPET_BATCH_SIZE):
            key_start, start, length = (
                values[offset : offset + _SNIPPET_BATCH_SIZE]
                for values in (key_starts, starts, lengths)
            )
            content = byte_windows[start] * (np.arange(width) < length[:, None])
            content[np.arange(len(content)), length] = 1
            doc_indices = np.searchsorted(chunk.offsets, start, "right") - 1
            snippets = np.empty(len(content), snippet_dtype)
            snippets["content"] = content.view(snippet_dtype["content"]).ravel()
            snippets["route"] = arrays.hash_rows(
                byte_windows[key_start, :key_bytes]
            ) >> np.uint64(32)
            snippets["start"], snippets["length"] = (
                start - chunk.offsets[doc_indices],
                length,
            )
            for name in ("doc_id", "version"):
                snippets[name] = np.asarray(rows[name])[doc_indices]
            yield snippets

    seeds, starts, lengths = get_seed_contexts("ordinary")
    yield from build_snippets(seeds, sampler.seed_bytes, starts, lengths)
    _, starts, lengths = get_seed_contexts("crowded")
    starts, ends = arrays.union_of_spans(
        starts, starts + lengths - sampler.match_bytes + 1
    )
    window_starts = arrays.concat_ranges(starts, ends - starts)
    yield from build_snippets(
        window_starts,
        sampler.match_bytes,
        window_starts,
        np.full(len(window_starts), sampler.match_bytes),
    )


def _has_earlier_duplicate(contents: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the byte strings that also occur with a smaller id."""
    order = np.argsort(np.ascontiguousarray(contents), kind="stable")
    bounds = arrays.run_offsets(arrays.run_start_mask(contents[order]))
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[order] = ids[order] > np.repeat(
        np.minimum.reduceat(ids[order], bounds[:-1]), np.diff(bounds)
    )
    return is_duplicate


def _to_spans(snippets: np.ndarray) -> np.ndarray:
    return snippets[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE)


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge consecutive spans of the same text where each starts within or at the end of the previous one."""
    starts = spans["start"]
    ends = spans["start"] + spans["length"]
    is_run_start = arrays.run_start_mask(spans["doc_id"]) | arrays.run_start_mask(
        spans["version"]
    )
    is_run_start[1:] |= (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1])
    return _merge_runs(spans, is_run_start)


def _merge_runs(spans: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    merged = spans.compress(is_run_start)
    merged["length"] = (
        np.maximum.reduceat(
            spans["start"] + spans["length"], np.flatnonzero(is_run_start)
        )
        - merged["start"]
    )
    return merged


def _split_exact_duplicates(snippets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the snippets with no duplicate from an earlier document in this batch, and the spans of the rest."""
    is_duplicate = _has_earlier_duplicate(snippets["content"], snippets["doc_id"])
    return snippets.compress(~is_duplicate), _merge_adjacent_spans(
        _to_spans(snippets).compress(is_duplicate)
    )


def _collapse_repeats(snippets: np.ndarray, match_bytes: int) -> np.ndarray:
    """Collapse runs of identical snippets with adjacent or overlapping windows, so periodic text shuffles few."""
    snippets = snippets.take(np.argsort(snippets["route"], kind="stable"))
    is_run_start = np.logical_or.reduce(
        [
            arrays.run_start_mask(snippets[name])
            for name in ("content", "doc_id", "version")
        ]
    )
    start_deltas = np.diff(snippets["start"])
    is_run_start[1:] |= (start_deltas < 0) | (start_deltas > match_bytes)
    return _merge_runs(snippets, is_run_start)


def _batch_by_route(snippets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of a few thousand snippets sorted by route, without splitting a route across batches."""
    order = np.argsort(snippets["route"])
    bounds = arrays.run_offsets(arrays.run_start_mask(snippets["route"][order]))
    for route_slice in arrays.iter_bounded_slices(bounds, _COMPARISON_BATCH_SIZE):
        yield snippets.take(order[bounds[route_slice.start] : bounds[route_slice.stop]])


def _find_overlap_spans(snippets: np.ndarray, match_bytes: int) -> np.ndarray:
    """Return the spans of windows that also occur in an earlier document's snippet with the same route."""
    snippets = snippets.compress(
        arrays.duplicate_run_mask(arrays.run_start_mask(snippets["route"]))
    )
    contents = np.ascontiguousarray(snippets["content"])
    counts = np.strings.str_len(contents) - match_bytes
    snippet_indices = np.repeat(np.arange(len(snippets)), counts)
    offsets = arrays.concat_ranges(np.zeros_like(counts), counts)
    byte_matrix = contents.view(np.uint8).reshape(-1, contents.itemsize)
    windows = (
        sliding_window_view(byte_matrix, match_bytes, axis=1)[snippet_indices, offsets]
        .view(f"S{match_bytes}")
        .ravel()
    )
    is_duplicate = _has_earlier_duplicate(windows, snippets["doc_id"][snippet_indices])
    spans = _to_spans(snippets).take(snippet_indices[is_duplicate])
    spans["start"] += offsets[is_duplicate]
    spans["length"] -= counts[snippet_indices[is_duplicate]] - 1
    return _merge_adjacent_spans(spans)
