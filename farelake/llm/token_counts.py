"""Exact token counts for every prefix of a text, for BPE models with an end-of-word suffix.

Truncating a text changes the tokens near the boundary, so prefix counts cannot be read off the full
encoding. However, dropping the last token of an encoding gives the encoding of the remaining text. Dynamic
programming can therefore derive each prefix's last token from shorter prefixes, and its count is one more
than the count where that token starts. With the counts stored, truncation and budget checks are lookups.

The job runs in one pass without a shuffle. The vocabulary, whose size is fixed by its file, is broadcast.
"""

import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    reverse,
    size,
    transform,
    when,
)
from tokenizers import normalizers

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk
from farelake.llm.frames import (
    add_package_to_worker_path,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.memos import (
    PairCache,
    WordCache,
    iter_slices,
    punctuation_boundaries,
    survives_cutting,
)
from farelake.llm.vocabulary import SYMBOL_TO_BYTE, Vocabulary

# Pre-tokenizer pattern of the supported models: contractions, letter runs, single digits and other symbol runs.
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_TOKENIZER_STEPS = [
    ("NFC", None),
    ("Replace", r"\s+"),
    ("Lowercase", None),
    ("Split", WORD_SPLIT_PATTERN),
    ("ByteLevel", None),
]
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_UTF8_CONTINUATION_SYMBOLS = frozenset(
    symbol for symbol, byte in SYMBOL_TO_BYTE.items() if 0x80 <= byte < 0xC0
)


def with_prefix_counts(docs: DataFrame, path: str) -> DataFrame:
    """Add ``prefix_counts``, where element i (0-based) is the token count of the first i characters of ``text``.

    Also adds ``n_tokens``, the total count. Special tokens in the text count as one each, and none are added.
    The tokenizer applies NFC normalization first, so ``text`` is returned in NFC: its tokens are the same,
    and no prefix ends inside a composed character. Invalid UTF-8 is replaced with U+FFFD.

    Null texts stay null and, like empty ones, have 0 tokens. Texts are processed in full, in linear time and
    with memory proportional to the longest. Each input row yields one output row regardless of its other columns,
    so duplicates are kept and empty input gives empty output. Existing columns with the new names are overwritten.
    """
    add_package_to_worker_path(docs.sparkSession)
    counter = docs.sparkSession.sparkContext.broadcast(
        PrefixCounter(Vocabulary.load(path))
    )

    @arrow_udf("composed string, counts array<int>")
    def count_prefixes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(counter.value.count, iter_slices(batches))

    counts_df = wrap_rows(docs, table=count_prefixes(make_valid_utf8(text_or_empty())))
    return unwrap_rows(
        counts_df,
        text=coalesce("table.composed", make_valid_utf8("row.text")),
        prefix_counts=col("table.counts"),
        n_tokens=element_at("table.counts", -1).cast("long"),
    )


def count_prefix_tokens(counts: Column, num_chars: Column | int) -> Column:
    """Return the token count of the first ``num_chars`` characters, clamping ``num_chars`` to the text length."""
    return get(
        counts, least(greatest(lit(num_chars), lit(0)), size(counts) - 1).cast("int")
    )


def max_prefix_length(counts: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens, or 0 for a negative or null budget.

    Counts can decrease as a word is completed, so find the last position within budget, not the first over it.
    """
    budget = greatest(lit(budget), lit(0))
    reverse_position = array_position(
        reverse(transform(counts, lambda count: count <= budget)), True
    )
    return (
        size(counts)
        - when(element_at(counts, -1) <= budget, 1).otherwise(reverse_position)
    ).cast("int")


def truncate_to_budget(text: Column, counts: Column, budget: Column | int) -> Column:
    """Return the longest prefix of a text with at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(counts, budget))


class PrefixCounter:
    """Computes prefix token counts for whole texts on executors, word by word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        steps = [
            (step["type"], step.get("pattern", {}).get("Regex"))
            for step in vocabulary.steps
        ]
        if (
            steps != _TOKENIZER_STEPS
            or not vocabulary.word_end
            or not all(map(survives_cutting, vocabulary.specials))
        ):
            raise ValueError(
                "prefix counts need a lower-casing model with word ends and the standard word split"
            )
        self.vocabulary = vocabulary
        self._compose = normalizers.NFC()
        self._programme = _WordPrefixDP(vocabulary)
        self._words = WordCache(self._programme.steps)

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's prefix ``counts`` and, if it is not already in NFC, its ``composed`` form."""
        self._programme.growths.trim()
        composed = pa.array(
            [self._composed(text.as_py()) for text in texts], texts.type
        )
        deltas, offsets = self._words.apply(
            *_normalize_and_split_words(TextChunk.of(composed.fill_null(texts)))
        )
        return arrays.struct_array(
            composed=composed, counts=_prefix_sums(deltas.view(np.int16), offsets // 2)
        )

    def _composed(self, text: str) -> str | None:
        if unicodedata.is_normalized("NFC", text):
            return None
        parts = self.vocabulary.split_specials(text)
        parts[::2] = map(self._compose.normalize_str, parts[::2])
        return "".join(parts)


class _WordPrefixDP:
    """Computes the prefix token counts of a single word by dynamic programming."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.growths = PairCache(partial(_find_merged_token, vocabulary))
        self._lower = normalizers.Lowercase()
        ids = vocabulary.ids
        word_end = vocabulary.word_end
        self._byte_tokens = {
            symbol: (ids[symbol + word_end], ids[symbol]) for symbol in SYMBOL_TO_BYTE
        }
        self._lengths = [1] * (max(ids.values()) + 1)
        for token, (left, right) in vocabulary.parts.items():
            self._lengths[token] = self._lengths[left] + self._lengths[right]

    def steps(self, word: bytes) -> bytes:
        """Return the token count delta for each character of a word, packed as int16."""
        parts = self.vocabulary.split_specials(word.decode())
        counts = [0]
        for plain, special in zip(parts[::2], parts[1::2]):
            # A special token is tokenized as plain text until its last character.
            start = len(counts) - 1
            self._extend(counts, plain + special[:-1])
            counts.append(counts[start + len(plain)] + 1)
        self._extend(counts, parts[-1])
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the prefix token count for each character of plain text."""
        lowercased = text.lower() if text.isascii() else self._lower.normalize_str(text)
        base_index = len(counts)
        for piece, (start, _) in self.vocabulary.splitter.pre_tokenize_str(lowercased):
            counts += counts[-1:] * (base_index + start - len(counts))
            self._extend_by_piece(counts, piece)
            if piece in _LONG_CONTRACTIONS:
                # When truncated, these contractions tokenize as an apostrophe and a letter.
                counts[-2] = counts[-3] + 1
        counts += counts[-1:] * (base_index + len(lowercased) - len(counts))
        if len(lowercased) != len(text):
            ends = accumulate(
                len(self._lower.normalize_str(character)) for character in text
            )
            counts[base_index:] = [counts[base_index + end - 1] for end in ends]

    def _extend_by_piece(self, counts: list[int], piece: str) -> None:
        """Append the prefix token count for each character of a piece encoded with one symbol per byte.

        For each word-internal prefix, ``totals`` holds the count and ``merges`` the cached merges of its last token.
        If the piece ended there instead, its last byte would be an end-of-word token, which merges the same way.
        """
        merge_cache = self.growths
        lengths = self._lengths
        byte_tokens = self._byte_tokens
        merges, totals = [merge_cache[None]], [counts[-1]]
        for end, symbol in enumerate(piece, 1):
            final_token, inner_token = byte_tokens[symbol]
            while merged_token := merges[start := end - lengths[final_token]][
                final_token
            ]:
                final_token = merged_token
            if symbol in _UTF8_CONTINUATION_SYMBOLS:
                counts.pop()
            counts.append(totals[start] + 1)
            while merged_token := merges[start := end - lengths[inner_token]][
                inner_token
            ]:
                inner_token = merged_token
            totals.append(totals[start] + 1)
            merges.append(merge_cache[inner_token])


def _find_merged_token(
    vocabulary: Vocabulary, before: int | None, token: int
) -> int | None:
    """Return the token that ``token`` merges into after a prefix whose own encoding ends in ``before``, or None.

    Until ``before`` is formed, the prefix ends in its right child, and earlier in that token's right child.
    ``token`` merges with the earliest of these whose merge with it takes priority over its merge to the left.
    """
    merges = vocabulary.merged
    parts = vocabulary.parts
    merged_token, rank_limit = None, float("inf")
    while before is not None:
        if merges.get((before, token), rank_limit) < rank_limit:
            merged_token = merges[before, token]
        rank_limit = before
        before = parts[before][1] if before in parts else None
    return merged_token


def _normalize_and_split_words(chunk: TextChunk) -> tuple[TextChunk, np.ndarray]:
    """Return the normalized texts and a mask of their split boundaries.

    Whitespace becomes spaces and word-initial capitals are lowercased; neither affects token counts.
    """
    is_space = chunk.is_space()
    lowercased = chunk.data | (chunk.is_letter() & np.roll(is_space, 1)) * np.uint8(32)
    return replace(
        chunk, data=np.where(is_space, np.uint8(32), lowercased)
    ), is_space | punctuation_boundaries(chunk)


def _prefix_sums(deltas: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the cumulative sums of each text's deltas, with a leading 0 for the empty prefix."""
    totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
    bounds = offsets + np.arange(len(offsets))
    totals -= np.repeat(totals[bounds[:-1]], np.diff(bounds))
    return arrays.list_array(totals, bounds)
