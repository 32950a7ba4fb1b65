"""Tests for BPE encoding, decoding and prefix token counts against the tokenizers library."""

import hashlib
import json
import struct
import unicodedata
from collections import Counter
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex
from tokenizers import Tokenizer

from farelake.llm import queries
from farelake.llm.bpe import BacktrackingEncoder, BpeCodec, TextEncoder, with_token_ids
from farelake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from farelake.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from farelake.llm.vocabulary import SYMBOL_TO_BYTE, Vocabulary, get_tokenizer_path
from farelake.operators.frames import create_local_dataframe
from tests.llm import corpora
from tests.llm.corpora import make_edge_case_texts, generate_text, make_texts_df

FRAGMENTS = [
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |>".split(),
    *"'s 're 'VE 'll ' r e the ing aaaa === .. , A. The 12 ½ İ Σ ΑΣ ß".split(),
    *" \n\t\r\x00\x1c\x85\xa0\u180e\u2003\u2028\u3000\ufeff\u0301\u0338\u1100\u1161\u212b\ua7ce\ua7cb語😀é",
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def ours(kind: type, name: str):
    return kind(Vocabulary.load(get_tokenizer_path(name)))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_backtracking_encoder_matches_reference_tokenizer(texts):
    encoded = ours(TextEncoder, BYTE_TOKENIZER).encode(pa.array(texts))
    assert encoded.to_pylist() == [
        get_reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_prefix_counts_match_reference_tokenizer(texts):
    for text, result in zip(
        texts, ours(PrefixCounter, WORD_TOKENIZER).count(pa.array(texts)).to_pylist()
    ):
        normalized = result["composed"] or text
        assert result["counts"] == [
            len(get_reference_token_ids(WORD_TOKENIZER, normalized[:end]))
            for end in range(len(normalized) + 1)
        ]
        assert result["counts"][-1] == len(
            get_reference_token_ids(WORD_TOKENIZER, text)
        )


@pytest.mark.parametrize(
    "unit", ["a", "ab", "=", " ", "\n", "語", generate_text(1, 50).replace(" ", "")]
)
def test_long_runs_without_word_breaks(unit):
    text = unit * (50_001 // len(unit))
    encoded = ours(TextEncoder, BYTE_TOKENIZER).encode(pa.array([text]))
    assert encoded.to_pylist() == [get_reference_token_ids(BYTE_TOKENIZER, text)]
    counts = (
        ours(PrefixCounter, WORD_TOKENIZER)
        .count(pa.array([text]))
        .to_pylist()[0]["counts"]
    )
    assert all(
        counts[end] == len(get_reference_token_ids(WORD_TOKENIZER, text[:end]))
        for end in (1, 777, len(text))
    )


def test_encoder_skips_tokens_unreachable_by_merges(tmp_path):
    config = json.loads(library(BYTE_TOKENIZER).to_str()) | {"added_tokens": []}
    tokens = [*SYMBOL_TO_BYTE, "bc", "ab", "abc"]
    merges = [["b", "c"], ["a", "b"], ["ab", "c"]]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(tokens)},
        "merges": merges,
    }
    (tmp_path / "own.json").write_text(json.dumps(config))

    encoder = BacktrackingEncoder(Vocabulary.load(str(tmp_path / "own.json")))
    assert [tokens[token_id] for token_id in encoder.encode_piece("abcab")] == [
        "a",
        "bc",
        "ab",
    ]


def test_rejects_incompatible_tokenizer_file():
    for kind, name in ((TextEncoder, WORD_TOKENIZER), (PrefixCounter, BYTE_TOKENIZER)):
        with pytest.raises(ValueError):
            ours(kind, name)


@pytest.fixture(scope="module")
def codec(spark):
    return BpeCodec(spark, get_tokenizer_path(BYTE_TOKENIZER))


def test_edge_case_documents_round_trip(spark, codec):
    docs_df = corpora.with_conflicting_columns(
        make_texts_df(spark, make_edge_case_texts())
    ).withColumn("n_tokens", lit("old"))
    encoded_df = with_token_ids(docs_df, codec)
    assert corpora.count_udf_calls(encoded_df, "bpe_round_trip") == 1
    rows = encoded_df.collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_texts()
    )
    corpora.assert_conflicting_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == get_reference_token_ids(BYTE_TOKENIZER, row.text)
        assert row.n_tokens == len(row.token_ids) and row.round_trips
    assert with_token_ids(docs_df.limit(0), codec).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, codec):
    truncated_ids = get_reference_token_ids(BYTE_TOKENIZER, "a😀")[:-1]
    sequences_df = create_local_dataframe(
        spark,
        [(truncated_ids,), ([64, None, -1, 10**6, 50256],), (None,), ([],)],
        "ids array<int>",
    )
    decoded = [
        row[0] for row in sequences_df.select(codec.decode(col("ids"))).collect()
    ]
    assert decoded == [
        library(BYTE_TOKENIZER).decode(truncated_ids),
        "a<|endoftext|>",
        "",
        "",
    ]

    invalid_utf8 = unhex(lit("61FF")).cast("string")
    assert (
        spark.range(1).select(codec.decode(codec.encode(invalid_utf8))).first()[0]
        == "a\ufffd"
    )


def test_truncation_and_prefix_lookups_reuse_prefix_counts(spark):
    texts = [
        *make_edge_case_texts(),
        (1, "Cafe\u0301 internationalization isn't easy"),
        (2, "two words"),
    ]
    docs_df = corpora.with_conflicting_columns(make_texts_df(spark, texts))
    counts = col("prefix_counts")
    derived_columns = {
        "cut": truncate_to_budget(col("text"), counts, 3),
        "early": count_prefix_tokens(counts, 12),
    }
    result_df = with_prefix_counts(
        docs_df, get_tokenizer_path(WORD_TOKENIZER)
    ).withColumns(derived_columns)
    assert corpora.count_udf_calls(result_df, "count_prefixes") == 1
    rows = result_df.collect()

    normalized = [
        (doc_id, text and unicodedata.normalize("NFC", text)) for doc_id, text in texts
    ]
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(normalized)
    corpora.assert_conflicting_columns_preserved(rows)
    for row in rows:
        text = row.text or ""
        assert (row.n_tokens, row.early) == (
            len(get_reference_token_ids(WORD_TOKENIZER, text)),
            len(get_reference_token_ids(WORD_TOKENIZER, text[:12])),
        )
        prefixes_within_budget = [
            text[:end]
            for end in range(200)
            if len(get_reference_token_ids(WORD_TOKENIZER, text[:end])) <= 3
        ]
        assert row.cut == (row.text and prefixes_within_budget[-1])
    assert (
        with_prefix_counts(
            docs_df.limit(0), get_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_queries_match_reference_tokenizer(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )

    def get_expected_digests(text: str) -> tuple:
        ids = get_reference_token_ids(BYTE_TOKENIZER, text)
        contents = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(content).hexdigest() for content in contents)

    def get_expected_budget_stats(text: str) -> tuple:
        n_tokens = len(get_reference_token_ids(WORD_TOKENIZER, text))
        return len(text.encode()), n_tokens, n_tokens > 2048

    for query, get_expected in (
        (queries.bpe_round_trip, get_expected_digests),
        (queries.token_budgets, get_expected_budget_stats),
    ):
        rows = query(spark, sample_dir).collect()
        assert {row[0]: row[1:4] for row in rows} == {
            doc_id: get_expected(text) for doc_id, text in texts.items()
        }
