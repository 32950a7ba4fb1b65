"""Two separate feature views for document quality scoring: text content, and page metadata and layout."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
)

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk

# Byte classes for bigram counts. Unlisted bytes fall into an additional, final class for symbols.
_BYTE_CLASSES = (
    bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t\n\v\f\r",
    b".,;:'\"()-",
    b"!?",
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = {
    byte: class_id for class_id, members in enumerate(_BYTE_CLASSES) for byte in members
}
_BYTE_CLASS_LOOKUP = np.array(
    [_BYTE_TO_CLASS.get(byte, len(_BYTE_CLASSES)) for byte in range(256)], np.uint8
)

_WORD_BINS = 128
_PAGE_BINS = 256
_CHUNK_BYTES = 2**20


def content_view(text: Column) -> Column:
    """Return packed features of the full text: frequencies of hashed words, byte-class bigrams and repeated words."""

    @arrow_udf("binary")
    def extract_content_features(texts: pa.Array) -> pa.Array:
        features = np.vstack(
            [
                _content_features(chunk).astype(np.float16)
                for chunk in arrays.iter_chunks(texts, _CHUNK_BYTES)
            ]
        )
        offsets = np.arange(len(features) + 1) * features[0].nbytes
        return arrays.binary_array(features.view(np.uint8).ravel(), offsets).cast(
            texts.type
        )

    return extract_content_features(text.cast("binary"))


def page_view(text: Column, metadata: Sequence[Column]) -> Column:
    """Return hashed feature indices for a page's metadata and its log-bucketed size and layout statistics.

    None of these features encodes which words or symbols the text contains.
    """
    n_bytes = octet_length(text)
    n_lines, n_segments = (
        n_bytes - octet_length(replace(text, lit(delimiter))) + 1
        for delimiter in ("\n", " ")
    )

    def bucketize(value: Column, buckets_per_doubling: int) -> Column:
        return floor(log2(value + 1) * buckets_per_doubling)

    layout = [
        bucketize(n_bytes, 1),
        bucketize(n_lines, 1),
        bucketize(n_bytes / n_lines, 2),
        bucketize(n_bytes / (n_lines + n_segments), 8),
    ]
    features = (feature.cast("string") for feature in (*metadata, *layout))
    return array(
        *(
            pmod(F.hash(lit(i), feature), lit(_PAGE_BINS))
            for i, feature in enumerate(features)
        )
    )


def content_matrix(views: pa.Array | pa.ChunkedArray) -> np.ndarray:
    n_features = _WORD_BINS + _BYTE_CLASS_COUNT**2 + 2
    return (
        arrays.binary_parts(views)[0]
        .view(np.float16)
        .astype(np.float32)
        .reshape(len(views), n_features)
    )


def page_matrix(views: pa.Array | pa.ChunkedArray) -> np.ndarray:
    bins, offsets = arrays.list_parts(views)
    matrix = np.zeros((len(views), _PAGE_BINS), np.float32)
    matrix[arrays.segment_ids(offsets), bins] = 1
    return matrix


def _content_features(chunk: TextChunk) -> np.ndarray:
    words, word_offsets = chunk.words()
    word_ids = np.asarray(words.indices)
    doc_indices = arrays.segment_ids(word_offsets)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, words.dictionary.to_numpy(False)), np.int64
    )

    byte_classes = _BYTE_CLASS_LOOKUP[chunk.data]
    previous_classes = np.append(np.uint8(0), byte_classes)
    previous_classes[chunk.offsets] = _BYTE_CLASS_LOOKUP[ord(" ")]
    bigrams = previous_classes[:-1] * np.uint8(_BYTE_CLASS_COUNT) + byte_classes

    doc_word_ids = doc_indices * len(hashes) + word_ids
    is_consecutive_repeat = ~arrays.run_start_mask(doc_word_ids)
    is_repeat = ~arrays.run_start_mask(np.sort(doc_word_ids))
    frequencies = [
        _normalized_histograms(hashes[word_ids] % _WORD_BINS, _WORD_BINS, word_offsets),
        _normalized_histograms(bigrams, _BYTE_CLASS_COUNT**2, chunk.offsets),
        _normalized_histograms(is_consecutive_repeat, 2, word_offsets)[:, 1:],
        _normalized_histograms(is_repeat, 2, word_offsets)[:, 1:],
    ]
    return np.sqrt(np.hstack(frequencies))


def _normalized_histograms(
    bins: np.ndarray, n_bins: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each segment's elements in each bin."""
    lengths = np.diff(offsets)
    flat_bins = np.repeat(np.arange(len(lengths)) * n_bins, lengths) + bins
    return (
        np.bincount(flat_bins, minlength=len(lengths) * n_bins).reshape(-1, n_bins)
        / np.maximum(lengths, 1)[:, None]
    )
