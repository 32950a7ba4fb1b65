"""Compare operators with brute-force results on inputs that require splitting large groups or iterating."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, count_if, lit

from farelake.operators.bloom import build_filter, might_contain
from farelake.operators.distinct import exclude_existing
from farelake.operators.frames import create_local_dataframe
from farelake.operators.graphs import connected_components, page_rank
from farelake.operators.kmeans import k_means
from farelake.operators.ordered import (
    collapse_runs,
    compute_lower_medians,
    compute_quantiles,
)
from farelake.workspace import materialize
from tests import brute_force
from tests.comparing import assert_close_rows, to_multiset, collect_normalized_rows


def test_quantiles_for_group_spanning_many_chunks(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "hot": [rng.random() for _ in range(600)] + [0.5] * 101,
        "single": [7.0],
        **{
            f"small {size}": [float(rng.randrange(4)) for _ in range(size)]
            for size in range(2, 12)
        },
    }
    df = create_local_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "name string, x double",
    )

    assert_close_rows(
        collect_normalized_rows(
            compute_quantiles(
                df, ["name"], "x", least=0.0, median=0.5, upper=0.9, greatest=1.0
            )
        ),
        [
            (name, len(values), *np.quantile(values, [0, 0.5, 0.9, 1]).tolist())
            for name, values in groups.items()
        ],
    )
    assert to_multiset(compute_lower_medians(df, ["name"], "x")) == to_multiset(
        (name, len(values), sorted(values)[(len(values) - 1) // 2])
        for name, values in groups.items()
    )


def test_collapse_runs_across_chunk_boundaries(spark, as_if_large):
    rng = random.Random(2)
    sequences = {
        "flapping": [rng.choice([None, 1, 1, 2]) for _ in range(300)],
        "stuck": [5] + [None] * 400 + [5, 5],
        **{
            f"small {size}": [rng.randrange(2) for _ in range(size)]
            for size in range(1, 20)
        },
    }
    rows, expected = [], []
    for key, states in sequences.items():
        rows += [
            (key, position // 3, position, state)
            for position, state in enumerate(states)
        ]
        runs = [
            list(run) for _, run in groupby(enumerate(states), key=lambda item: item[1])
        ]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), 1):
            expected.append(
                (
                    key,
                    run[0][1],
                    run_number,
                    len(run),
                    run[0][0] // 3,
                    next_run and next_run[0][0] // 3,
                )
            )
    rng.shuffle(rows)

    df = create_local_dataframe(
        spark, rows, "key string, time long, position long, state long"
    )
    assert to_multiset(
        collapse_runs(df, "key", ["time", "position"], ["state"])
    ) == to_multiset(expected)


def test_connected_components_with_long_chain_star_and_loops(spark):
    chain_edges = list(pairwise(range(300)))
    star_edges = [(1000, 1000 + i) for i in range(1, 200)]
    edges = [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-1, -2), (-7, -7), (5, 5)]

    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect():
        nodes_by_component[component].add(node)

    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(range(300)),
        set(range(1000, 1200)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(
            create_local_dataframe(spark, [], "a string, b string")
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "weights",
    [
        {(1, 2): 3, (1, 3): 1, (2, 2): 1, (2, 4): 2, (5, 1): 1},
        {(1, 2): 1, (2, 1): 5, (3, 1): 1},
        {},
    ],
    ids=["dead ends", "no dead ends", "empty"],
)
def test_page_rank(spark, weights):
    edges_df = create_local_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    expected = brute_force.page_rank(list(Counter(weights).elements()), iterations=7)
    assert_close_rows(
        collect_normalized_rows(
            page_rank(edges_df, iterations=7).select("node", "score")
        ),
        expected.items(),
    )


def test_page_rank_of_a_graph_too_large_to_broadcast(spark, as_if_large):
    edges = [(0, target) for target in range(1, 40)] + [(1, 0), (2, 3)]
    edges_df = create_local_dataframe(
        spark, [(*edge, 1) for edge in edges], "source long, target long, weight long"
    )
    scores_df = page_rank(edges_df, iterations=3).select("node", "score")
    assert_close_rows(
        collect_normalized_rows(scores_df),
        brute_force.page_rank(edges, iterations=3).items(),
    )


def test_k_means_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centroid(spark):
    points_df = create_local_dataframe(
        spark, [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (2.0, 0.0)], "x double, y double"
    )
    clusters_df = k_means(
        points_df, [(0.0, 0.0), (2.0, 0.0), (-1e-7, 90.0)], iterations=1
    )
    assert collect_normalized_rows(clusters_df) == [
        (1, 0.5, 0.0, 2),
        (2, 2.0, 0.0, 2),
        (3, -1e-7, 90.0, 0),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select(
        concat(lit("cab-"), "id").alias("key"), (col("id") < 20_000).alias("known")
    )
    bloom_filter_df = materialize(build_filter(keys_df.filter("known"), "key"))
    match_counts = dict(
        might_contain(keys_df, "key", bloom_filter_df, "found")
        .groupBy("known")
        .agg(count_if("found"))
        .collect()
    )

    assert match_counts[True] == 20_000 and match_counts[False] < 200
    assert bloom_filter_df.count() * 64 < 2 * 20_000  # Under two bytes per key.


def test_empty_bloom_filter_matches_no_keys(spark):
    keys_df = create_local_dataframe(spark, [("",), (None,)], "key string")
    bloom_filter_df = build_filter(keys_df.filter("key IS NULL"), "key")
    assert to_multiset(
        might_contain(keys_df, "key", bloom_filter_df, "found")
    ) == to_multiset([("", False), (None, False)])


def test_shuffled_anti_joins_match_nulls_nans_and_zeros(spark, as_if_large):
    existing_df = create_local_dataframe(
        spark, [(None,), (math.nan,), (0.0,), (0.0,)], "x double"
    )
    candidates_df = create_local_dataframe(
        spark, [(None,), (-math.nan,), (-0.0,), (1.0,)], "x double"
    )
    assert collect_normalized_rows(
        exclude_existing(candidates_df, existing_df, ["x"])
    ) == [(1.0,)]
