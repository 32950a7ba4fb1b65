"""Byte-level BPE encoding by backtracking, and decoding through an offset table.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that the pair's concatenated text encodes to those same two tokens (Berglund and van der Merwe, 2023). The
encoder therefore applies no merges. It takes the longest token at the current position that is compatible with
the previous token, and backtracks if there is none. Each position is abandoned at most once, so the running
time is linear in the text length, even for text without word boundaries.

Encoding and decoding each take one pass with no shuffle. The vocabulary, whose size is fixed by its file, is broadcast.
"""

from array import array
from collections.abc import Iterator
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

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

_DECODE_BATCH_SIZE = 2**18

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


class BpeCodec:
    """Column functions for one tokenizer file. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        add_package_to_worker_path(spark)
        vocabulary = Vocabulary.load(path)
        self._encoder = spark.sparkContext.broadcast(TextEncoder(vocabulary))
        self._table = spark.sparkContext.broadcast(OffsetTable(vocabulary))

    def encode(self, text: Column) -> Column:
        """Encode a whole text as token ids. Special tokens in the text are recognized, but none are added.

        A null or empty text has no tokens. Bytes that are not valid UTF-8 are encoded as U+FFFD.
        """
        encoder = self._encoder

        @arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(encoder.value.encode, iter_slices(batches))

        return bpe_encode(make_valid_utf8(text))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null or unknown ids are skipped, and a null array decodes to an empty string. If the ids start or end
        in the middle of a character, its bytes are replaced with U+FFFD.
        """
        table = self._table

        @arrow_udf("string")
        def bpe_decode(sequences: pa.Array) -> pa.Array:
            return table.value.decode(sequences)

        return bpe_decode(ids)

    def round_trip(self, text: Column, packed: bool = False) -> Column:
        """Encode and decode a text in one Python worker, returning a struct of its ``ids`` and ``decoded`` text.

        If ``packed``, the ids are one binary value of little-endian 32-bit integers, as training data loaders expect.
        """
        encoder, table = self._encoder, self._table

        @arrow_udf(f"ids {'binary' if packed else 'array<int>'}, decoded string")
        def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(encoder.value.encode, iter_slices(batches)):
                yield arrays.struct_array(
                    ids=_packed(ids) if packed else ids, decoded=table.value.decode(ids)
                )

        return bpe_round_trip(make_valid_utf8(text))


def with_token_ids(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    A null or empty text has no tokens. Texts are encoded whole, so memory use scales with the longest one. Each
    input row produces one output row regardless of its other columns, so duplicates are kept and an empty table
    stays empty. Existing columns with the same names as the new ones are replaced.
    """
    rows = wrap_rows(
        docs, text=text_or_empty(), coded=codec.round_trip(text_or_empty())
    )
    ids = col("coded.ids")
    round_trips = col("coded.decoded") == col("text")
    return unwrap_rows(
        rows, token_ids=ids, n_tokens=F.size(ids).cast("long"), round_trips=round_trips
    )


class TextEncoder:
    """Encodes whole texts word by word on the executors."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        steps = [
            (step["type"], step.get("use_regex", True), step.get("add_prefix_space"))
            for step in vocabulary.steps
        ]
        is_plain = steps == [("ByteLevel", True, False)] and not vocabulary.word_end
        if not is_plain or not all(map(survives_cutting, vocabulary.specials)):
            raise ValueError(
                "the encoder needs the standard byte-level split, without normalizer or word ends"
            )
        self._encoder = BacktrackingEncoder(vocabulary)
        self._words = WordCache(self._encoder.encode_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._encoder.compatible.trim()
        chunk = TextChunk.of(texts)
        data, offsets = self._words.apply(
            chunk, _word_boundaries(chunk) | punctuation_boundaries(chunk)
        )
        return arrays.list_array(data.view(np.int32), offsets // 4)


class BacktrackingEncoder:
    """Encodes single words. The Aho-Corasick automaton is built lazily on each worker."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.compatible = PairCache(partial(_is_valid_token_pair, vocabulary))

    def encode_word(self, word: bytes) -> bytes:
        """Encode UTF-8 text as packed 32-bit token ids."""
        tokens = array("i")
        for index, part in enumerate(self.vocabulary.split_specials(word.decode())):
            if index % 2:
                tokens.append(self.vocabulary.specials[part])
            else:
                for piece, _ in self.vocabulary.splitter.pre_tokenize_str(part):
                    tokens.extend(self.encode_piece(piece))
        return tokens.tobytes()

    def encode_piece(self, piece: str) -> list[int]:
        """Encode a pre-tokenized piece, given in the byte-level alphabet (one symbol per byte)."""
        compatible = self.compatible
        matches = self._matches
        size = len(piece)
        longest_matches = [None] * (size + 1)
        for end_index, match in self._automaton.iter(piece):
            longest_matches[end_index + 1 - match[1]] = match

        tokens, failed_positions = [], set()
        position, match = 0, longest_matches[0]
        while position < size:
            if match is None:
                failed_positions.add(position)
                _, length, match = matches[tokens.pop()]
                position -= length
                continue
            token, length, match = match
            if position + length not in failed_positions and (
                not tokens or compatible[tokens[-1]][token]
            ):
                tokens.append(token)
                position += length
                match = longest_matches[position]
        return tokens

    @cached_property
    def _matches(self) -> dict[int, tuple]:
        """Map each token reachable through merges to (token id, length, match of its longest proper prefix)."""
        ids = self.vocabulary.ids
        parts = self.vocabulary.parts
        reachable = {ids[symbol] for symbol in SYMBOL_TO_BYTE}
        for token, pair in parts.items():
            if reachable.issuperset(pair) and _is_valid_token_pair(
                self.vocabulary, *pair, until=token
            ):
                reachable.add(token)

        matches = {}
        for text in sorted(
            (text for text, token in ids.items() if token in reachable), key=len
        ):
            prefixes = (
                matches.get(ids.get(text[:end])) for end in range(len(text) - 1, 0, -1)
            )
            matches[ids[text]] = (
                ids[text],
                len(text),
                next(filter(None, prefixes), None),
            )
        return matches

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text, token in self.vocabulary.ids.items():
            if token in self._matches:
                automaton.add_word(text, self._matches[token])
        automaton.make_automaton()
        return automaton


class OffsetTable:
    """The bytes of all tokens in one buffer. Token i spans offsets i to i + 1; the last entry is an empty sentinel."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        token_texts = {
            token: text
            for text, token in vocabulary.ids.items()
            if text not in vocabulary.specials
        }
        token_bytes = {
            token: bytes(SYMBOL_TO_BYTE[symbol] for symbol in text)
            for token, text in token_texts.items()
        }
        token_bytes |= {
            token: text.encode() for text, token in vocabulary.specials.items()
        }
        entries = [token_bytes.get(token, b"") for token in range(max(token_bytes) + 2)]
        self.data = np.frombuffer(b"".join(entries), np.uint8)
        self.offsets = arrays.lengths_to_offsets(
            np.array([len(entry) for entry in entries])
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids, row_offsets = arrays.list_parts(sequences)
        sentinel_id = len(self.offsets) - 2
        decoded = []
        for rows in arrays.iter_bounded_slices(row_offsets, _DECODE_BATCH_SIZE):
            batch_offsets = row_offsets[rows.start : rows.stop + 1]
            tokens = ids[batch_offsets[0] : batch_offsets[-1]]
            tokens = np.where(
                (tokens >= 0) & (tokens < sentinel_id), tokens, sentinel_id
            ).astype(np.int64)
            starts = self.offsets[tokens]
            lengths = self.offsets[tokens + 1] - starts
            texts = np.split(
                self.data[arrays.concat_ranges(starts, lengths)],
                arrays.lengths_to_offsets(lengths)[
                    batch_offsets[1:-1] - batch_offsets[0]
                ],
            )
            decoded.append(
                pa.array(
                    [text.tobytes().decode(errors="replace") for text in texts],
                    pa.string(),
                )
            )
        return pa.concat_arrays(decoded)


def _is_valid_token_pair(
    vocabulary: Vocabulary, left: int, right: int, until: float = float("inf")
) -> bool:
    """Check that no merge with a token id below ``until`` crosses the boundary while the two tokens are built.

    Merges are undone in reverse order, replacing the more recently merged token with its part at the boundary.
    Ties go to the leftmost merge, so a merge across the boundary wins a tie only against the right token.
    """
    merged = vocabulary.merged
    parts = vocabulary.parts
    while merged.get((left, right), until) >= until:
        if left > right and left in parts:
            until, left = left, parts[left][1]
        elif right in parts:
            until, right = right + 1, parts[right][0]
        else:
            return True
    return False


def _packed(sequences: pa.ListArray) -> pa.Array:
    ids, offsets = arrays.list_parts(sequences)
    return arrays.binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _word_boundaries(chunk: TextChunk) -> np.ndarray:
    """Return a mask of safe split points: a space followed by non-whitespace always starts a pre-tokenized piece."""
    unsafe = np.append(_IS_WHITESPACE_LEAD_BYTE.take(chunk.data), True)
    unsafe[chunk.offsets] = True
    return (chunk.data == 32) & ~unsafe[1:]
