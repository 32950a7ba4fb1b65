"""Tests for Hilbert curve nearest neighbour search against a brute-force reference."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from farelake.llm import neighbours
from farelake.llm.hilbert import hilbert_keys
from farelake.llm.neighbours import CurveSearchConfig, nearest_neighbours
from farelake.operators.frames import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.indices([2**bits] * axes).reshape(axes, -1)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(keys)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize(("own_dimensions", "widest_window"), [(3, 60), (48, 3000)])
def test_recall_generalizes_beyond_sampled_queries(
    spark, monkeypatch, own_dimensions, widest_window
):
    rng = np.random.default_rng(own_dimensions)
    basis = np.linalg.qr(rng.standard_normal((48, own_dimensions)))[0]
    matrix = (
        (rng.standard_normal((3000, own_dimensions)) @ basis.T)
        .astype(np.float32)
        .astype(float)
    )
    windows = []
    needed_window = neighbours._needed_window
    monkeypatch.setattr(
        neighbours,
        "_needed_window",
        lambda *args: windows.append(needed_window(*args)) or windows[0],
    )

    vectors_df = create_local_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    )
    rows = nearest_neighbours(
        vectors_df, col("vec_id") % 10 == 0, search=CurveSearchConfig(recall_sample=50)
    ).collect()

    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(rows):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, 3000, 10))
    for query_id, top_k in rows_by_query.items():
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        assert [row["rank"] for row in top_k] == list(range(1, 11))
        assert [row.score for row in top_k] == pytest.approx(
            sorted(distances[row.vec_id] for row in top_k), rel=1e-14
        )
        hits += len({row.vec_id for row in top_k} & set(np.argsort(distances)[1:11]))
    assert (
        hits / len(rows) >= 0.9
        and rows[0].sample_recall >= 0.95
        and windows[0] <= widest_window
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark, as_if_large):
    duplicates = [(n, [1.0, 0.0]) for n in range(100, 400)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    edge_cases = [
        (0, [9.0, 9.0]),
        (0, [9.0, 9.0]),
        (1, [9.0, 8.0]),
        (1, [9.0, 6.0]),
        (2, [8.0, 9.0]),
        (None, [9.0, 9.0]),
    ]
    rows = [
        *duplicates,
        *edge_cases,
        *((1000 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA)
    )

    actual = sorted(
        nearest_neighbours(vectors_df, col("vec_id") % 100 == 0, k=3).collect()
    )
    assert [row[:4] for row in actual[:3]] == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 1.0),
        (0, 3, 100, 145**0.5),
    ]
    expected = {100: [101, 102, 103], 200: [100, 101, 102], 300: [100, 101, 102]}
    assert [(row.query_id, row.vec_id) for row in actual[3:]] == [
        (n, id_) for n, ids in expected.items() for id_ in ids
    ]


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_neighbours_when_fewer_than_k(spark, count):
    vectors_df = create_local_dataframe(
        spark, [(n, [1e7 + n]) for n in range(count)], VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(vectors_df, col("vec_id") == 0)
    assert result_df.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(row[:4] for row in result_df.collect()) == [
        (0, n, n, float(n)) for n in range(1, count)
    ]
