"""Bounded caches that let a Python worker tokenize each common word and evaluate each token pair only once."""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa

from farelake.llm import arrays
from farelake.llm.arrays import TextChunk

MAX_CACHED_WORDS = 300_000
MAX_CACHED_PAIRS = 500_000

# Longer words rarely repeat, and caching them would leave the cache's size in bytes unbounded.
_MAX_CACHED_WORD_BYTES = 48

_SLICE_BYTES = 2**21


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split text batches into slices of a few megabytes, since their tokens use several times as much memory."""
    for texts in batches:
        yield from (
            texts[chunk.rows] for chunk in arrays.iter_chunks(texts, _SLICE_BYTES)
        )


def punctuation_boundaries(chunk: TextChunk) -> np.ndarray:
    """Return a mask of the commas and periods that follow a letter.

    Each one starts a new pre-token, and splitting there reduces the number of distinct words.
    """
    return ((chunk.data == ord(",")) | (chunk.data == ord("."))) & np.roll(
        chunk.is_letter(), 1
    )


def survives_cutting(special: str) -> bool:
    """Check whether word splitting leaves a special token intact.

    The token must start with a symbol and have no whitespace, comma or period after that.
    """
    return re.fullmatch(r"[^\s\w][^\s.,]*", special) is not None


class WordCache:
    """Applies a bytes-to-bytes function to every word in a text chunk, with an LRU cache for short words."""

    def __init__(self, convert: Callable[[bytes], bytes]) -> None:
        self._convert = convert

    def apply(
        self, chunk: TextChunk, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the words marked by ``word_starts``, returning the concatenated results and each text's offset."""
        words, first_word_indices = chunk.cut(word_starts)
        encoded = words.dictionary_encode()
        convert_cached = self._remembered
        convert = self._convert
        results = [
            (
                convert_cached(word)
                if len(word) <= _MAX_CACHED_WORD_BYTES
                else convert(word)
            )
            for word in encoded.dictionary.to_numpy(False)
        ]
        data, offsets = arrays.binary_parts(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return data, offsets[first_word_indices]

    @cached_property
    def _remembered(self) -> Callable[[bytes], bytes]:
        return lru_cache(MAX_CACHED_WORDS)(self._convert)


class PairCache(dict):
    """Memoizes a function of two tokens as ``cache[left][right]``. Populated lazily, since few pairs ever occur."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, left: Hashable) -> dict:
        return self.setdefault(left, _LazyRow(partial(self._function, left)))

    def trim(self) -> None:
        if sum(map(len, self.values())) > MAX_CACHED_PAIRS:
            self.clear()


class _LazyRow(dict):
    __slots__ = ("_function",)

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, right: Hashable) -> object:
        return self.setdefault(right, self._function(right))
