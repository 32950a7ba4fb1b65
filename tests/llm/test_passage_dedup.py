"""Tests for passage deduplication against a brute-force reference that indexes every byte window."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import passage_dedup, queries
from farelake.llm.arrays import TextChunk
from farelake.llm.blocks import decompress
from farelake.llm.passage_dedup import remove_indexed_passages, remove_repeated_passages
from farelake.llm.suffix_index import MinimizerSampler, SuffixIndex
from tests.llm import corpora
from tests.llm.corpora import (
    TextRecord,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
)


def brute_force_passage_dedup(texts: list[TextRecord], window_size: int) -> Counter:
    contents = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    first_doc_by_window = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - window_size + 1):
            first_doc_by_window.setdefault(content[start : start + window_size], doc_id)

    results = Counter()
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1 if doc_id is not None else 0):
            if first_doc_by_window[content[start : start + window_size]] < doc_id:
                removal_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[
            doc_id,
            tuple(run.span() for run in re.finditer(b"x+", removal_mask)),
            kept_bytes,
        ] += 1
    return results


def to_result_multiset(rows: list) -> Counter:
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )


def generate_overlapping_texts(count: int, window_size: int) -> list[TextRecord]:
    """Generate texts from overlapping, roughly window-sized substrings of one source that includes periodic runs."""
    rng = random.Random(window_size)
    source = (
        generate_text("source", 150) + "ab" * window_size + "\x00" * 2 * window_size
    )

    def sample_substring() -> str:
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(window_size // 2, 2 * window_size)
        ] + rng.choice(["", "!", "é"])

    ids = rng.sample(range(10 * count), count)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(1, 4))))
        for doc_id in ids
    ]


@given(
    st.binary(min_size=50, max_size=50),
    st.binary(max_size=40),
    st.integers(32_700, 32_790),
)
def test_minimizer_is_independent_of_window_offset(window, trailing_bytes, offset):
    def get_minimizer_positions(content: bytes) -> list[int]:
        return MinimizerSampler(50).picks(
            TextChunk(
                slice(0, 1),
                np.frombuffer(content, np.uint8),
                np.array([0, len(content)]),
            )
        )

    (position,) = get_minimizer_positions(window)
    assert position + MinimizerSampler(50).seed_bytes <= 50
    assert offset + position in get_minimizer_positions(
        random.Random(offset).randbytes(offset) + window + trailing_bytes
    )


@pytest.mark.parametrize(
    ("length", "batches", "crowd"), [(50, 4, 10**6), (50, 1, 4), (13, 6, 9)]
)
def test_dedup_matches_brute_force(spark, monkeypatch, length, batches, crowd):
    monkeypatch.setattr(passage_dedup, "CROWDED_SEED", crowd)
    texts = generate_overlapping_texts(250, length)
    rows = remove_repeated_passages(
        make_texts_df(spark, texts), length, batches
    ).collect()
    assert to_result_multiset(rows) == brute_force_passage_dedup(texts, length)


def test_dedup_matches_brute_force_when_shards_exceed_shuffle_fan_out(
    spark, monkeypatch
):
    monkeypatch.setattr("farelake.llm.blocks.FAN_OUT", 3)
    monkeypatch.setattr(passage_dedup, "shard_count", lambda *_: 11)
    texts = generate_overlapping_texts(150, 50)
    assert to_result_multiset(
        remove_repeated_passages(make_texts_df(spark, texts), batches=2).collect()
    ) == brute_force_passage_dedup(texts, 50)


@pytest.mark.parametrize("crowd", [4, 10**6])
def test_dedup_matches_brute_force_on_periodic_texts(spark, monkeypatch, crowd):
    monkeypatch.setattr(passage_dedup, "CROWDED_SEED", crowd)
    runs = [
        generate_text(period, 20).encode("ascii", "ignore").decode()[:period] * 60
        for period in (1, 7, 49, 50, 51, 60)
    ]
    texts = list(enumerate([*(run[3:53] for run in runs), *runs]))
    assert to_result_multiset(
        remove_repeated_passages(make_texts_df(spark, texts), batches=1).collect()
    ) == brute_force_passage_dedup(texts, 50)


def test_handles_edge_case_documents_and_match_length_boundary(spark, as_if_large):
    ascii_text = generate_text("letters", 40).encode("ascii", "ignore").decode()
    boundary_cases = enumerate(
        [
            ascii_text,
            f"#{ascii_text[:49]}#",
            f"#{ascii_text[:50]}#",
            ascii_text[60:90],
            ascii_text[90:120],
        ],
        1,
    )
    texts = [
        *make_edge_case_texts(),
        *boundary_cases,
        (6, generate_text("twice", 20) * 2),
        (2**41, "x" * 51),
    ]
    docs_df = corpora.with_conflicting_columns(make_texts_df(spark, texts))
    rows = remove_repeated_passages(docs_df).collect()

    assert to_result_multiset(rows) == brute_force_passage_dedup(texts, 50)
    assert {row.doc_id for row in rows if row.removed_spans} == {-1, 3, 2**40, 2**41}
    corpora.assert_conflicting_columns_preserved(rows)
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_index_grows_incrementally_and_merges_equal_sized_levels(spark, folder):
    texts = generate_overlapping_texts(140, 50)
    for batch in range(7):
        index = SuffixIndex(folder, shards=3)
        index.add(make_texts_df(spark, texts[batch::7]))
    (index.folder / "7-8-interrupted" / "part-0.parquet").touch()

    assert [level.batches for level in index.levels()] == [4, 2, 1]
    blocks = (
        spark.read.parquet(*(level.folder.path for level in index.levels()))
        .select("suffixes")
        .dropna()
        .collect()
    )
    shard_seeds = [
        decompress(block, index.sampling.suffix_type)["seed"].tolist()
        for block in blocks
    ]
    assert (
        all(seeds == sorted(seeds) for seeds in shard_seeds)
        and max(Counter(sum(shard_seeds, [])).values()) == 1
    )
    assert to_result_multiset(
        remove_indexed_passages(make_texts_df(spark, texts), index).collect()
    ) == brute_force_passage_dedup(texts, 50)
    with pytest.raises(ValueError):
        SuffixIndex(folder, shards=4)


def test_query_matches_brute_force(spark, sample_dir):
    texts = list(
        map(
            tuple,
            queries.read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_passage_dedup(texts, 50)
    ]
    assert sorted(
        map(tuple, queries.deduplicated_passages(spark, sample_dir).collect())
    ) == sorted(expected)
