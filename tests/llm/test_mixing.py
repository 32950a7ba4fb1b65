"""Tests for source mixing, checked against a single pass over the sorted documents."""

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col

from farelake.llm import queries
from farelake.llm.mixing import (
    MixPlan,
    exponential_key,
    plain_text_score,
    cyclic_source_weights,
)
from farelake.llm.statements import SOURCE_SIZES_SQL
from farelake.operators import joins
from farelake.operators.frames import create_local_dataframe
from tests.llm import corpora
from tests.llm.corpora import make_edge_case_texts, generate_text, split_words

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, as_if_large):
    sources = ["", "B", "a", "src10", "src2", "\uffff", "😀", None]
    docs_df = create_local_dataframe(
        spark,
        [(n, "x", source) for n, source in enumerate(reversed(sources * 2))],
        DOCS_SCHEMA,
    )
    assert dict(cyclic_source_weights(docs_df, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_allocates_full_epochs_then_remainder_in_sampling_key_order(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    sources = (
        ["tiny"] * 10
        + ["small"] * 100
        + [None] * 190
        + ["hot"] * 600
        + ["unlisted"] * 100
    )
    docs_df = create_local_dataframe(
        spark,
        [
            (n, generate_text(n, 5 + n % 2 * 10), source)
            for n, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    weights_df = create_local_dataframe(
        spark,
        [("tiny", 20.0), ("small", 7.0), (None, 3.0), ("hot", 2.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    allocations = {
        row.doc_id: row
        for row in MixPlan(docs_df.repartition(5), weights_df).allotments().collect()
    }

    # The tiny source hits its cap immediately; the small one does so only after that excess is redistributed.
    targets = {"tiny": 300, "small": 3000, None: 4020, "hot": 2680, "unlisted": 0}
    sorted_ids = [
        row.doc_id
        for row in docs_df.orderBy(exponential_key(plain_text_score(), 0)).collect()
    ]
    for source, target in targets.items():
        epochs, remaining_budget = divmod(target, 10 * sources.count(source))
        for row in (
            allocations[doc_id] for doc_id in sorted_ids if sources[doc_id] == source
        ):
            assert (row.source_size, row.target) == (
                10 * sources.count(source),
                pytest.approx(target),
            )
            assert row.taken == row.size * (epochs + (row.size / 2 < remaining_budget))
            remaining_budget -= row.size


def test_higher_quality_documents_are_sampled_more_often(spark):
    scores = [4.0, 1.0, None, float("nan"), -1.0]
    docs_df = create_local_dataframe(
        spark,
        [(n, "a b", "s", scores[n % 5]) for n in range(20_000)],
        f"{DOCS_SCHEMA}, score double",
    )
    mix = MixPlan(
        docs_df,
        create_local_dataframe(spark, [("s", 1.0)], WEIGHTS_SCHEMA),
        col("score"),
        volume=0.05,
    )
    sample_counts = Counter(row.doc_id % 5 for row in mix.documents().collect())
    assert (
        sample_counts[0] + sample_counts[1] == sample_counts.total() == 1000
        and 3.2 < sample_counts[0] / sample_counts[1] < 4.4
    )


def test_edge_case_documents_are_repeated_as_allocated(spark):
    rows = [
        (doc_id, text, "long" if (doc_id or 0) > 0 else None)
        for doc_id, text in make_edge_case_texts()
    ]
    docs_df = corpora.with_conflicting_columns(
        create_local_dataframe(spark, [*rows, (7, "", "wordless")], DOCS_SCHEMA)
    )
    mix = MixPlan(docs_df, cyclic_source_weights(docs_df, (5, 2, 1)))
    allocations = mix.allotments().collect()
    mixed_rows = mix.documents().collect()

    assert (
        len(allocations) == len(rows) + 1 and mix.documents().columns == docs_df.columns
    )
    corpora.assert_conflicting_columns_preserved(mixed_rows)
    expected = Counter(
        (row.doc_id, row.size) for row in allocations for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_rows)
        == expected
    )
    assert expected[-2, 80] == 6 and all(size for _, size in expected)


def test_empty_input_produces_empty_mix(spark):
    docs_df = create_local_dataframe(spark, [], DOCS_SCHEMA)
    mix = MixPlan(docs_df, cyclic_source_weights(docs_df, (5, 2, 1)))
    assert mix.allotments().collect() == mix.documents().collect() == []


def test_source_mix_matches_reference_sql_and_meets_targets(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    rows = mixed_df.collect()
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    assert sorted(row[:3] for row in rows) == sorted(
        connection.sql(SOURCE_SIZES_SQL).fetchall()
    )

    rows_by_source = defaultdict(list)
    sources = dict(connection.sql("SELECT doc_id, source FROM documents").fetchall())
    for row in rows:
        rows_by_source[sources[row.doc_id]].append(row)
    assert sum(
        source_rows[0].target for source_rows in rows_by_source.values()
    ) == pytest.approx(sum(row.size for row in rows))
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)
