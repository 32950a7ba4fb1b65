"""Tests for line deduplication and the underlying patience diff."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farelake.llm.line_dedup import remove_common_blocks
from farelake.llm.patience import align, common_blocks
from tests.llm import corpora
from tests.llm.corpora import make_edge_case_texts, generate_text, make_texts_df

items = st.lists(st.integers(0, 9), max_size=25)


def longest_common_subsequence(a: list, b: list) -> int:
    lengths = [0] * (len(b) + 1)
    for item_a in a:
        prev_lengths = lengths.copy()
        for j, item_b in enumerate(b):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if item_a == item_b
                else max(lengths[j], prev_lengths[j + 1])
            )
    return lengths[-1]


def remove_duplicate_blocks(texts: list[str]) -> list[str]:
    seen, deduped_texts = set(), []
    for lines in (text.split("\n") for text in texts):
        blocks = {
            range(start, end): tuple(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        duplicate_indices = {
            n
            for span, block in blocks.items()
            if block in seen and len("".join(block).encode()) >= 20
            for n in span
        }
        deduped_texts.append(
            "\n".join(
                line for n, line in enumerate(lines) if n not in duplicate_indices
            )
        )
        seen.update(blocks.values())
    return deduped_texts


@given(items, items)
def test_alignment_matches_equal_items_in_order_and_is_maximal(a, b):
    matches = align(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    boundaries = [(-1, -1), *matches, (len(a), len(b))]
    for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
        assert (
            i < next_i
            and j < next_j
            and not set(a[i + 1 : next_i]) & set(b[j + 1 : next_j])
        )


@given(st.permutations(range(12)), st.permutations(range(3, 15)))
def test_unique_items_are_aligned_optimally(a, b):
    assert len(align(a, b)) == longest_common_subsequence(a, b)


def test_unique_items_take_precedence_over_frequent_ones():
    assert common_blocks("x}}}ab.y", "zab.}}}w") == [range(4, 7)]


def test_removes_common_blocks_from_later_documents(spark):
    a, b, c, d, e = (generate_text(n, 8) for n in range(5))
    cases = {
        1: (f"{a}\nOk.\n{b}\nYes.\n{c}\nNo.", None, 0),
        2: (f"{d}\n  {a}\r\n\nOk.\n{b}\n{e}", f"{d}\n{e}", 3),
        3: (f"{a}\nOk.\n{b}\nYes.\n{c}\nNo.", "", 6),
        4: ("Yes.\nShort lines are no block.\nNo.", None, 0),
        5: (f"{c}\n{a}\nOk.\n{b}", "", 4),
        6: (f"{e}\nFrom two documents.\n{c}", "From two documents.", 2),
        7: ("red\ngreen\nblue\nblack\nwhite\nbrown", None, 0),
        8: ("Colours:\nred\ngreen\nblue\nblack\nwhite\nbrown", "Colours:", 6),
    }
    rows = remove_common_blocks(
        make_texts_df(spark, [(n, case[0]) for n, case in cases.items()])
    ).collect()
    expected = {
        n: (text if deduped is None else deduped, num_removed)
        for n, (text, deduped, num_removed) in cases.items()
    }
    assert {row.doc_id: (row.text, row.n_lines_removed) for row in rows} == expected


def test_removes_reordered_blocks_their_duplicates_and_repeated_lines(spark):
    a, b = (f"{generate_text(n, 8)}\n{generate_text(n + 1, 8)}" for n in (0, 2))
    shared_line = generate_text("line", 8)
    unique_line = generate_text("own", 8)
    texts = [
        f"{a}\n{b}",
        *[f"{b}\n{a}"] * 4,
        shared_line,
        f"{shared_line}\n{unique_line}\n{shared_line}",
    ]
    rows = sorted(
        remove_common_blocks(make_texts_df(spark, enumerate(texts))).collect()
    )
    assert [(row.text, row.n_lines_removed) for row in rows] == [
        (texts[0], 0),
        *[("", 4)] * 4,
        (shared_line, 0),
        (unique_line, 2),
    ]


@pytest.mark.parametrize("rare_holders", [3, 1000])
def test_keeps_only_first_occurrence_of_boilerplate_and_duplicate_text(
    spark, as_if_large, rare_holders
):
    footer = generate_text("footer", 9)
    duplicate_text = f"{generate_text('copied', 20)}\nBye."
    texts = [
        (n, duplicate_text if n % 3 == 0 else f"{generate_text(n, 12)}\n{footer}")
        for n in range(300)
    ]
    rows = remove_common_blocks(
        make_texts_df(spark, texts), rare_holders=rare_holders
    ).collect()
    expected = {
        n: "" if n % 3 == 0 else generate_text(n, 12) for n in range(2, 300)
    } | dict(texts[:2])
    assert {row.doc_id: row.text for row in rows} == expected


@pytest.mark.parametrize("rare_holders", [3, 1000])
def test_rare_and_frequent_block_removal_matches_brute_force(spark, rare_holders):
    rng, (a, b, c) = random.Random(1), (generate_text(name, 8) for name in "abc")
    texts = [
        f"{a}\n{b}",
        f"{b}\n{a}",
        f"{a}\n{a}",
        *(f"{c}\nBye.\n{generate_text(n, 8)}" for n in range(6)),
    ]
    lines = [
        a,
        b,
        c,
        "Ok.",
        "No.",
        "Thanks.",
        "See you then.",
        *(generate_text(f"line {n}", 4) for n in range(40)),
    ]
    texts += [
        "\n".join(rng.choices(lines[: rng.choice([7, 47])], k=rng.randint(1, 9)))
        for _ in range(200)
    ]
    rows = remove_common_blocks(
        make_texts_df(spark, enumerate(texts)), rare_holders=rare_holders
    ).collect()
    assert [row.text for row in sorted(rows)] == remove_duplicate_blocks(texts)


def test_handles_edge_case_documents(spark):
    docs_df = corpora.with_conflicting_columns(
        make_texts_df(spark, make_edge_case_texts())
    )
    rows = remove_common_blocks(docs_df).collect()
    corpora.assert_conflicting_columns_preserved(rows)

    def get_expected_text(text: str | None) -> str | None:
        return text and text.replace(f"\n{generate_text('usual', 80)}", "").replace(
            f"\n{generate_text('other', 70)}", ""
        )

    assert Counter(row[:2] for row in rows) == Counter(
        (n, get_expected_text(text)) for n, text in make_edge_case_texts()
    )
    assert remove_common_blocks(docs_df.limit(0)).collect() == []
