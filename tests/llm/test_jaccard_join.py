"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm import jaccard_join
from farelake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_pairs,
    sufficient_overlap,
    suffix_bound,
)
from tests.llm import corpora
from tests.llm.corpora import (
    TextRecord,
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    split_words,
)

token_sets = st.sets(st.integers(0, 120), min_size=1, max_size=90)


def get_shingles(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_jaccard_clusters(
    texts: list[TextRecord], shingle_size: int = 5, threshold_pct: int = 75
) -> Counter:
    shingle_sets = [get_shingles(text, shingle_size) for _, text in texts]
    groups = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and groups[a] != groups[b]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]

    def get_min_doc_id(group: int) -> int | None:
        return min(
            (
                n
                for (n, _), doc_group in zip(texts, groups)
                if doc_group == group and n is not None
            ),
            default=None,
        )

    return Counter(
        (doc_id, len(shingles), get_min_doc_id(group))
        for (doc_id, _), shingles, group in zip(texts, shingle_sets, groups)
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            rng.choice(["x", "y", f"w{rng.random()}"])
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(seed: int, num_docs: int) -> list[TextRecord]:
    """Generate near-duplicates of four base texts by repeatedly applying a few edits to a random earlier text."""
    rng = random.Random(seed)
    texts = [
        generate_text(n, num_words) for n, num_words in enumerate((30, 40, 60, 90))
    ]
    while len(texts) < num_docs:
        texts.append(apply_random_edits(rng.choice(texts), rng, rng.randint(1, 4)))
    return list(zip(rng.sample(range(1000), num_docs), texts))


@given(token_sets, token_sets)
def test_suffix_filter_has_no_false_negatives(left, right):
    overlap = len(left & right)
    token_arrays = (np.array(sorted(left)), np.array(sorted(right)))
    assert overlap <= suffix_bound(*token_arrays) <= min(len(left), len(right))
    assert (
        sufficient_overlap(*token_arrays, overlap) == overlap
        and sufficient_overlap(*token_arrays, overlap + 1) is None
    )


@pytest.mark.parametrize(("length", "percent"), [(5, 75), (2, 80)])
def test_near_duplicate_groups_match_brute_force(spark, length, percent):
    texts = generate_near_duplicates(percent, 400)
    expected = brute_force_jaccard_clusters(texts, length, percent)
    assert 10 < len({component for *_, component in expected}) < 300
    assert (
        Counter(
            map(
                tuple,
                find_near_duplicate_groups(
                    make_texts_df(spark, texts), length, percent
                ).collect(),
            )
        )
        == expected
    )


def test_groups_match_brute_force_when_shard_count_exceeds_fan_out(spark, monkeypatch):
    monkeypatch.setattr("farelake.llm.blocks.FAN_OUT", 3)
    monkeypatch.setattr("farelake.llm.shingles.shard_count", lambda *_: 11)
    texts = generate_near_duplicates(1, 80)
    assert Counter(
        map(tuple, find_near_duplicate_groups(make_texts_df(spark, texts)).collect())
    ) == brute_force_jaccard_clusters(texts)


def test_pairs_and_neighbor_counts_match_brute_force(spark, as_if_large):
    near_duplicates = generate_near_duplicates(2, 200)
    texts = [
        *near_duplicates,
        *((1000 + n, text) for n, text in near_duplicates[::7]),
        *make_edge_case_texts(),
    ]
    docs_df = corpora.with_conflicting_columns(make_texts_df(spark, texts))
    texts_with_id = [(n, text or "") for n, text in texts if n is not None]
    canonical_ids = {text: n for n, text in sorted(texts_with_id, reverse=True)}
    shingles = {text: get_shingles(text) for text in canonical_ids}

    def match_pair(a: str, b: str) -> tuple[int, float] | None:
        overlap = len(shingles[a] & shingles[b])
        union_size = len(shingles[a] | shingles[b])
        return (
            (overlap, overlap / union_size)
            if overlap and 100 * overlap >= 75 * union_size
            else None
        )

    expected_pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), *match_pair(a, b))
        for a, b in combinations(canonical_ids, 2)
        if match_pair(a, b)
    ]
    neighbor_counts = {
        text: sum(bool(match_pair(text, other)) for _, other in texts_with_id)
        - bool(shingles[text])
        for text in canonical_ids
    }
    expected_members = [
        (n, canonical_ids[text], len(shingles[text]), neighbor_counts[text])
        for n, text in texts_with_id
    ]

    result = find_near_duplicate_pairs(docs_df)
    assert len(expected_pairs) > 50 and Counter(
        map(tuple, result.pairs.collect())
    ) == Counter(expected_pairs)
    assert Counter(map(tuple, result.members.collect())) == Counter(expected_members)
    assert [df.count() for df in find_near_duplicate_pairs(docs_df.limit(0))] == [0, 0]


def test_handles_threshold_boundary_short_texts_and_edge_case_documents(spark):
    words = generate_text("chain", 48).split()
    prefix_texts = [
        (n, " ".join(words[: size + 4])) for n, size in enumerate((44, 33, 24, 18))
    ]
    short_texts = list(
        enumerate(
            ["a b", "A\tB", "b a", "É", "é", "a a a a a", "a a a a a a a", "a a a a"],
            10,
        )
    )
    texts = [*prefix_texts, *short_texts, *make_edge_case_texts()]
    docs_df = corpora.with_conflicting_columns(make_texts_df(spark, texts))

    rows = find_near_duplicate_groups(docs_df).collect()
    assert Counter(map(tuple, rows)) == brute_force_jaccard_clusters(texts)
    duplicate_of = {
        row.doc_id: row.component_id for row in rows if row.doc_id != row.component_id
    }
    assert duplicate_of == {1: 0, 3: 2, 11: 10, 16: 15, None: -1}

    deduped_rows = drop_near_duplicates(docs_df).collect()
    corpora.assert_conflicting_columns_preserved(deduped_rows)
    assert Counter(row[:2] for row in deduped_rows) == Counter(
        {row for row in texts if row[0] not in duplicate_of or not row[1]}
    )
    assert (
        find_near_duplicate_groups(docs_df.limit(0)).collect()
        == drop_near_duplicates(docs_df.limit(0)).collect()
        == []
    )


def test_verification_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch, as_if_large
):
    rng = random.Random(3)
    original = generate_text("original", 150)
    # The truncated text is the most central set but is too short to match, so it is a poor initial cluster leader.
    texts = [
        *enumerate(apply_random_edits(original, rng, 2) for _ in range(1500)),
        (5000, " ".join(original.split()[:90])),
    ]
    verified_pairs = []
    original_similar = jaccard_join._PrefixJoin._similar

    def spy_similar(join, pairs_df):
        verified_pairs.extend(pairs_df.collect())
        return original_similar(join, pairs_df)

    monkeypatch.setattr(jaccard_join._PrefixJoin, "_similar", spy_similar)
    rows = find_near_duplicate_groups(make_texts_df(spark, texts)).collect()
    assert Counter(row.component_id for row in rows) == {0: 1500, 5000: 1}
    assert len(verified_pairs) == len(set(verified_pairs)) < 3 * len(texts)
