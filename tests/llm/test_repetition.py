"""Tests for the repetition quality rules against a brute-force reference."""

import random
from collections import Counter
from os.path import commonprefix

import duckdb
import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import queries
from farelake.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    with_repetition_metrics,
)
from farelake.llm.statements import BASE_MEASURES_SQL
from farelake.llm.suffix_arrays import build_suffix_array
from tests.llm import corpora
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    split_words,
)


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(values):
    symbols = [*values, 9]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_array]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "é\n", "#| ", "a\u00a0b ", "\n", "\r\n", "\t"]
    texts = [
        (n, "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randint(0, 150))))
        for n in range(300)
    ]
    texts += make_edge_case_texts()
    docs_df = corpora.with_conflicting_columns(make_texts_df(spark, texts))
    rows = with_repetition_metrics(
        docs_df, RepetitionLimits(long_repeat_words=5)
    ).collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    corpora.assert_conflicting_columns_preserved(rows)
    for row in rows:
        words, text = split_words(row.text), row.text or ""
        lines = [line for line in text.split("\n") if split_words(line)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (
            sum(map(text.count, "#*$%&|<>")),
            len(lines) - len(set(lines)),
        )
        assert row.n_repeat_words == len(find_repeated_ngram_positions(words, 3))
        assert [
            position for span in row.repeat_spans for position in range(*span)
        ] == sorted(find_repeated_ngram_positions(words, 5))
        assert row.covered_fraction == len(
            find_repeated_ngram_positions(words, 5)
        ) / max(len(words), 1)
        assert row.longest_repeat == 0 or find_repeated_ngram_positions(
            words, row.longest_repeat
        )
        assert not find_repeated_ngram_positions(words, row.longest_repeat + 1)


def test_rejects_documents_just_past_each_threshold(spark):
    def make_repeated_passage_text(passage_words: int, filler_words: int) -> str:
        return " ".join(
            [
                generate_text("repeat", passage_words),
                generate_text("between", filler_words),
                generate_text("repeat", passage_words),
            ]
        )

    def make_repeated_phrase_text(filler_words: int) -> str:
        return " ".join(
            [
                *(f"so it goes w{n}" for n in range(10)),
                generate_text("rest", filler_words),
            ]
        )

    cases = {
        generate_text(1, 49): (True, False),
        generate_text(1, 50): (False, True),
        make_repeated_phrase_text(20): (False, True),
        make_repeated_phrase_text(19): (True, False),
        make_repeated_passage_text(20, 160): (False, True),
        make_repeated_passage_text(20, 159): (False, False),
        make_repeated_passage_text(20, 59): (False, False),
        make_repeated_passage_text(100, 5000): (False, True),
        make_repeated_passage_text(101, 5000): (False, False),
        make_repeated_passage_text(501, 5000): (False, False),
    }
    rows = with_repetition_metrics(make_texts_df(spark, enumerate(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_rejects_repeated_passage_but_allows_repeated_sentence(spark):
    passage = generate_text("passage", 450)
    sentence = generate_text("sentence", 25)
    body = generate_text("body", 1600)
    texts = [f"{passage} {body} {passage}", f"{sentence} {body} {sentence}", body]
    rows = (
        with_repetition_metrics(make_texts_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, False),
        (False, True),
        (False, True),
    ]


def test_filter_preserves_columns_and_calls_udf_once(spark):
    docs_df = corpora.with_conflicting_columns(
        make_texts_df(spark, make_edge_case_texts())
    ).selectExpr("*", "'mine' AS kept")
    filtered_df = drop_repetitive(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and corpora.count_udf_calls(filtered_df, "measure") == 1
    )
    assert Counter((row.doc_id, row.kept) for row in filtered_df.collect()) == Counter(
        (doc_id, "mine") for doc_id in (-2, -2, -1, -1, None, 2**40)
    )
    assert drop_repetitive(docs_df.limit(0)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(BASE_MEASURES_SQL)
    actual_df = queries.repetition_verdicts(spark, sample_dir).select(expected.columns)
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
