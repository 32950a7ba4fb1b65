"""Connected components and PageRank, implemented as iterative joins and aggregations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from farelake.workspace import materialize, scratch_space

# Virtual node that redistributes the score of dangling nodes to all nodes. No real node may have this id.
_POOL_NODE_ID = -(2**63)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that an edge ``(a, b)`` connects to another node with its ``component``.

    The label is an arbitrary member of the component. This is randomised contraction (Bögeholz,
    Brand and Todor, 2020): every node maps to whichever of itself and its neighbours has the lowest hash,
    and the edges are relabelled to match. The graph shrinks by a constant factor per iteration, so paths
    of any length take a logarithmic number of iterations, and fully contracted components drop out.
    """
    with scratch_space(edges.sparkSession) as scratch:
        mappings = []
        remaining_edges = scratch.store(_normalize_edges(edges))
        for iteration in count():
            mappings.append(
                scratch.store(_choose_contraction_targets(remaining_edges, iteration))
            )
            for endpoint in ("a", "b"):
                mapped_edges = remaining_edges.join(
                    mappings[-1].withColumnRenamed("node", endpoint), endpoint
                )
                remaining_edges = mapped_edges.withColumn(
                    endpoint, col("component")
                ).drop("component")
            remaining_edges, edge_count = scratch.store_and_count(
                _normalize_edges(remaining_edges)
            )
            if edge_count == 0:
                break

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.select(
                col("node").alias("component"), col("component").alias("_final")
            )
            joined = mapping.join(final_labels, "component", "left")
            labels = joined.select(
                "node", coalesce("_final", "component").alias("component")
            )
        return materialize(labels)


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank for a graph with one ``(source, target, weight)`` row per pair of long ids.

    Returns each ``node`` with its ``score``, ``weight_in`` and ``weight_out``. Scores start uniform
    and sum to 1. A dangling node (one without outgoing edges) distributes its score to all nodes.

    Every iteration joins two materialized tables, so that adaptive query execution can split skewed partitions.
    """
    with scratch_space(edges.sparkSession) as scratch:
        edges = scratch.store(edges)
        nodes = scratch.store(_compute_degrees(edges))
        is_dangling = col("weight_out") == 0
        node_count, dangling_count = nodes.agg(
            F.count("*"), count_if(is_dangling)
        ).first()
        uniform_prob = 1 / max(node_count, 1)
        transitions = scratch.store(_build_transitions(edges, nodes, uniform_prob))

        base_score = when(
            col("node") == _POOL_NODE_ID, dangling_count * uniform_prob
        ).otherwise(uniform_prob)
        scores = (
            transitions.select(col("target").alias("node"))
            .distinct()
            .withColumn("score", base_score)
        )
        for _ in range(iterations):
            contributions = transitions.join(
                scores.withColumnRenamed("node", "source"), "source"
            )
            scores = scratch.store(
                contributions.groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("share")).alias("received"))
                .select(
                    "node",
                    (base_score * (1 - damping) + col("received") * damping).alias(
                        "score"
                    ),
                )
            )
        return materialize(
            nodes.join(scores, "node").select(
                "node", "score", "weight_in", "weight_out"
            )
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_contraction_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the node it contracts into, using a hash seeded by the iteration.

    On even iterations a leaf node always maps to its neighbour, which contracts a star graph in one pass.
    """
    hash_a = xxhash64(lit(iteration), "a")
    hash_b = xxhash64(lit(iteration), "b")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_a <= hash_b, col("a")).otherwise(col("b")).alias("offer"),
        least(hash_a, hash_b).alias("hash"),
        "a",
        "b",
    )
    target = min_by("offer", "hash")
    if iteration % 2 == 0:
        neighbour = when(col("node") == col("a"), col("b")).otherwise(col("a"))
        target = when(F.count("*") == 1, F.min(neighbour)).otherwise(target)
    return candidates.groupBy("node").agg(target.alias("component"))


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot("weight", ["source", "target"], "end", "node")
    is_incoming = col("end") == "target"
    return endpoints.groupBy("node").agg(
        F.sum(when(is_incoming, col("weight")).otherwise(0)).alias("weight_in"),
        F.sum(when(~is_incoming, col("weight")).otherwise(0)).alias("weight_out"),
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float
) -> DataFrame:
    """Build the transition matrix: the ``share`` of its score that each ``source`` passes to each ``target``.

    A virtual pool node receives a copy of every contribution to dangling nodes, so its score is always their
    total, which it redistributes to all nodes. This avoids a separate job per iteration to compute that total.
    """
    out_weights = nodes.select(col("node").alias("source"), "weight_out")
    edge_transitions = edges.join(out_weights, "source").select(
        "source", "target", (col("weight") / col("weight_out")).alias("share")
    )
    transitions_to_nodes = edge_transitions.union(
        nodes.select(lit(_POOL_NODE_ID), "node", lit(uniform_prob))
    )

    targets = nodes.select(
        col("node").alias("target"), (col("weight_out") == 0).alias("is_dead_end")
    )
    transitions_to_pool = (
        transitions_to_nodes.join(targets, "target")
        .filter(col("is_dead_end") | (col("source") == _POOL_NODE_ID))
        .groupBy("source")
        .agg(
            lit(_POOL_NODE_ID).alias("target"),
            F.sum(col("share") * col("is_dead_end").cast("int")),
        )
    )
    return transitions_to_nodes.union(transitions_to_pool)
