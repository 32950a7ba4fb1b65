"""Byte-level BPE vocabularies, read from tokenizer files in the JSON format of the ``tokenizers`` library.

This package applies the merges itself. Only pre-tokenization is delegated to the library, because what
counts as a letter depends on the Unicode version the library was built with.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import PreTokenizer

# Vocabularies encode printable Latin-1 bytes as themselves and all other bytes as characters starting at U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
_NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
SYMBOL_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + n): byte for n, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a BPE model.

    ``ids`` maps token strings to IDs, ``merged`` maps a token pair to its merged token, and ``parts`` is
    the inverse of ``merged``. Single-byte tokens come first and the remaining IDs follow merge order, so
    a higher ID means a later merge. ``word_end`` is the end-of-word suffix, if the model has one.
    ``steps`` holds the file's normalizer and pre-tokenizer configuration.
    """

    ids: dict[str, int]
    merged: dict[tuple[int, int], int]
    parts: dict[int, tuple[int, int]]
    specials: dict[str, int]
    special_pattern: re.Pattern
    word_end: str
    splitter: PreTokenizer
    steps: list[dict]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a tokenizer file on the driver. Raises ``ValueError`` if the model uses unsupported features."""
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported_options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or not SYMBOL_TO_BYTE.keys() <= model["vocab"].keys()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE model")

        ids = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
        merge_order = [max(ids[symbol] for symbol in SYMBOL_TO_BYTE), *merges.values()]
        if merge_order != sorted(set(merge_order)) or any(
            token <= max(pair) for pair, token in merges.items()
        ):
            raise ValueError(f"the ids of {path} do not follow the order of its merges")

        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        special_regex = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        return cls(
            ids=ids,
            merged=merges,
            parts={token: pair for pair, token in merges.items()},
            specials=special_tokens,
            special_pattern=re.compile(f"({special_regex or '(?!)'})"),
            word_end=model.get("end_of_word_suffix") or "",
            splitter=Tokenizer.from_str(content).pre_tokenizer,
            steps=_flatten_step(config["normalizer"])
            + _flatten_step(config["pre_tokenizer"]),
        )

    def split_specials(self, text: str) -> list[str]:
        """Split on special tokens, returning plain text at even indices and special tokens at odd indices."""
        return self.special_pattern.split(text)


def _flatten_step(step: dict | None) -> list[dict]:
    if step is None:
        return []
    return step.get("normalizers") or step.get("pretokenizers") or [step]
