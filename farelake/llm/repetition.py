"""Quality filters that reject short or repetitive documents, using suffix arrays to detect repeats.

Each document is evaluated independently, so the job runs in a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk
from farelake.llm.frames import (
    add_package_to_worker_path,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.suffix_arrays import find_maximal_repeats
from farelake.operators.frames import evaluate_once

SYMBOLS = b"#*$%&|<>"
SHORT_REPEAT_WORDS = 3

# Small enough for a chunk's suffix array to fit in the CPU cache.
_CHUNK_BYTES = 2**18

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _COUNT_COLUMNS),
        "repeat_spans array<struct<start: long, end: long>>",
    ]
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds a document must meet to pass the filters. All lengths are in words.

    The base rules require at least ``min_words``, with at most ``max_repeat_percent`` of them in repeats of three
    or more words. Repeats of at least ``long_repeat_words`` are too long to be common phrases: together they may
    cover at most ``max_covered_fraction`` of the words, and none may be longer than ``max_repeat_words``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    long_repeat_words: int = 10
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 100


def with_repetition_metrics(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add repetition metrics for each document's ``text``, plus the ``base_failed`` and ``kept`` flags.

    Words are split on ASCII whitespace and compared exactly. A repeat is a sequence of words that occurs
    at least twice in a document; occurrences may overlap, and the first occurrence is also counted.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and characters in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in repeats of three or more words.
    - ``repeat_spans``: the union of the long repeats, as half-open ranges of 0-based word indices.
      ``n_covered_words`` and ``covered_fraction`` are the number and fraction of words they cover.
    - ``longest_repeat``: the length of the longest repeat, in words.

    Null or empty text scores 0 on every metric and fails the base rules. Texts are processed in full, so memory
    usage scales with the longest. Returns one row per input row regardless of other columns, so duplicate rows
    get identical results and empty input returns no rows. Existing columns with the output names are overwritten.
    """
    add_package_to_worker_path(docs.sparkSession)

    @arrow_udf(_METRICS_SCHEMA)
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunks = arrays.iter_chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_compute_metrics(chunk, limits.long_repeat_words) for chunk in chunks]
        )

    docs_with_metrics = wrap_rows(
        docs, measures=evaluate_once(compute_batch_metrics(text_or_empty()))
    )
    metric_columns = {
        name: col("measures")[name] for name in (*_COUNT_COLUMNS, "repeat_spans")
    }
    return unwrap_rows(
        docs_with_metrics,
        **metric_columns,
        **_build_filter_columns(col("measures"), limits),
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that ``with_repetition_metrics`` marks as ``kept``, with their original columns unchanged."""
    return unwrap_rows(
        with_repetition_metrics(wrap_rows(docs, text=col("text")), limits).filter(
            "kept"
        )
    )


def _build_filter_columns(
    metrics: Column, limits: RepetitionLimits
) -> dict[str, Column]:
    n_words = metrics["n_words"]
    covered_fraction = metrics["n_covered_words"] / greatest(n_words, lit(1))
    base_failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    within_limits = (covered_fraction <= limits.max_covered_fraction) & (
        metrics["longest_repeat"] <= limits.max_repeat_words
    )
    return {
        "covered_fraction": covered_fraction,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
    }


def _compute_metrics(chunk: TextChunk, long_repeat_words: int) -> pa.StructArray:
    word_ids, doc_offsets = _encode_words(chunk)
    starts, lengths = find_maximal_repeats(word_ids)
    longest_repeat = np.zeros(len(chunk), np.int64)
    np.maximum.at(
        longest_repeat,
        arrays.segment_ids(np.searchsorted(starts, doc_offsets)),
        lengths,
    )

    def merge_repeat_spans(min_words: int) -> tuple[pa.ListArray, np.ndarray]:
        length_mask = lengths >= min_words
        span_starts, span_ends = arrays.union_of_spans(
            starts[length_mask], starts[length_mask] + lengths[length_mask]
        )
        offsets = np.searchsorted(span_starts, doc_offsets)
        doc_starts = doc_offsets[arrays.segment_ids(offsets)]
        spans = arrays.struct_array(
            start=span_starts - doc_starts, end=span_ends - doc_starts
        )
        return arrays.list_array(spans, offsets), arrays.segment_sums(
            span_ends - span_starts, offsets
        )

    def count_per_document(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), chunk.offsets))

    spans, n_covered_words = merge_repeat_spans(long_repeat_words)
    is_continuation_byte = (chunk.data & 0xC0) == 0x80
    return arrays.struct_array(
        n_words=np.diff(doc_offsets) - 1,
        word_chars=np.diff(chunk.offsets)
        - count_per_document(chunk.is_space() | is_continuation_byte),
        n_symbols=count_per_document(
            np.logical_or.reduce([chunk.data == symbol for symbol in SYMBOLS])
        ),
        n_dup_lines=np.array(
            [
                _count_duplicate_lines(text.tobytes())
                for text in np.split(chunk.data, chunk.offsets[1:-1])
            ]
        ),
        n_repeat_words=merge_repeat_spans(SHORT_REPEAT_WORDS)[1],
        n_covered_words=n_covered_words,
        longest_repeat=longest_repeat,
        repeat_spans=spans,
    )


def _encode_words(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Encode all texts as a single sequence of word ids and return it with each text's offset.

    Each text gets a disjoint id range and its own end sentinel, so one suffix array can cover the whole
    chunk without matching repeats across texts.
    """
    words, word_offsets = chunk.words()
    vocab_size = len(words.dictionary) + 1
    doc_offsets = word_offsets + np.arange(len(word_offsets))
    terminated_ids = np.insert(
        np.asarray(words.indices), word_offsets[1:], vocab_size - 1
    )
    return arrays.segment_ids(doc_offsets) * vocab_size + terminated_ids, doc_offsets


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
