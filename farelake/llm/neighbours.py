"""Approximate nearest neighbour (ANN) search using multiple space-filling curves.

Vectors are range-partitioned and assigned a position on each curve. Each query is compared with the vectors
in a window around its position, then the candidates from all curves are merged and ranked by exact distance.

The required window size depends on the data: small for clustered vectors or low intrinsic dimensionality,
and large for uniformly distributed vectors. It is therefore calibrated by running a brute-force search on
a sample of queries and choosing a window that reaches the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    collect_set,
    dense_rank,
    exists,
    explode,
    first,
    floor,
    forall,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from farelake.llm import arrays
from farelake.llm.frames import with_global_position, add_package_to_worker_path
from farelake.llm.hilbert import HilbertCurve
from farelake.operators.frames import create_local_dataframe
from farelake.operators.joins import salted_join
from farelake.workspace import ScratchSpace, materialize, scratch_space

_CANDIDATE_SCHEMA = "query long, point long, vec_id long, score double"
_RESULT_SCHEMA = (
    "query_id long, rank int, vec_id long, score double, sample_recall double"
)

# Minimum and maximum points per curve block, and the maximum number of distances a task holds in memory.
_BLOCK_POINTS = (64, 4096)
_DISTANCE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class CurveSearchConfig:
    """Configuration for the nearest neighbour search.

    The grids of the ``curves`` are fitted on at most ``grid_sample`` vectors, and the window is calibrated to
    reach ``recall`` on at most ``recall_sample`` queries. Each curve shuffles the vectors once, so searching
    only ``curves_per_pass`` at a time limits disk usage.
    """

    curves: int = 16
    recall: float = 0.95
    grid_sample: int = 4096
    recall_sample: int = 256
    curves_per_pass: int = 4
    seed: int = 0

    def passes(self) -> list[range]:
        curves = range(self.curves)
        return [
            curves[start : start + self.curves_per_pass]
            for start in curves[:: self.curves_per_pass]
        ]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours for each row matching ``is_query``, excluding itself.

    The input needs ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, the Euclidean distance in double precision. Ties go to the smaller id.
    ``sample_recall`` is the recall measured against brute-force results for a sample of the queries.

    Rows are dropped if their id is null, or if their vector is null, empty, all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows with the same id are deduplicated,
    keeping the minimum distance. Identical vectors are indexed and searched once. Other columns are ignored,
    and empty input returns no rows.
    """
    spark = vectors.sparkSession
    add_package_to_worker_path(spark)
    valid_vectors = _filter_valid_vectors(vectors, is_query)
    with scratch_space(spark) as scratch:
        # Use k + 1 because each query also matches itself.
        points = scratch.store(_points(valid_vectors, k + 1))
        sample_queries = _sample(
            points.filter("asked"), search.recall_sample, search.seed
        )
        if len(sample_queries) == 0:
            return create_local_dataframe(spark, [], _RESULT_SCHEMA)
        positions = _curve_positions(points, search, scratch)
        ground_truth = scratch.store(_brute_force(points, sample_queries, k + 1))
        window = max(k, _needed_window(ground_truth, positions, search.recall))

        indexed_points = scratch.store(points.join(positions, "point"))
        candidates = [
            scratch.store(_search_windows(indexed_points, curves, window, k + 1))
            for curves in search.passes()
        ]
        nearest = scratch.store(
            _rank_neighbours(reduce(DataFrame.union, candidates), "query", k + 1)
        )

        queries = valid_vectors.filter("asked").select(
            col("vec_id").alias("query_id"), "digest"
        )
        neighbours_by_digest = points.select(
            col("point").alias("query"), "digest"
        ).join(nearest, "query")
        neighbours = salted_join(
            queries, neighbours_by_digest, ["digest"], "query_id"
        ).filter("vec_id != query_id")
        recall = lit(_recall(ground_truth, nearest)).alias("sample_recall")
        return materialize(
            _rank_neighbours(neighbours, "query_id", k).select(
                "query_id", "rank", "vec_id", "score", recall
            )
        )


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid = vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    dimension = valid.agg(mode(F.size("embedding"), deterministic=True)).first()[0]
    digest = struct(
        *(xxhash64(lit(half), "embedding").alias(half) for half in ("high", "low"))
    )
    return valid.filter(F.size("embedding") == lit(dimension)).select(
        col("vec_id").cast("long"),
        "embedding",
        digest.alias("digest"),
        is_query.alias("asked"),
    )


def _points(rows: DataFrame, max_ids: int) -> DataFrame:
    """Deduplicate vectors into one ``point`` each, with its smallest ``ids`` and an ``asked`` flag for queries."""
    id_rank = dense_rank().over(Window.partitionBy("digest").orderBy("vec_id"))
    top_rows = rows.withColumn("place", id_rank).filter(col("place") <= max_ids)
    aggregations = first("embedding").alias("embedding"), collect_set("vec_id").alias(
        "ids"
    )
    query_digests = rows.filter("asked").select("digest", "asked").distinct()
    points = (
        top_rows.groupBy("digest")
        .agg(*aggregations)
        .join(query_digests, "digest", "left")
        .fillna(False, "asked")
    )
    return points.withColumn("point", monotonically_increasing_id())


def _sample(points: DataFrame, size: int, seed: int) -> pa.Table:
    return (
        points.orderBy(xxhash64(lit(seed), "digest"))
        .limit(size)
        .select("point", "embedding")
        .toArrow()
    )


def _embedding_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        arrays.list_parts(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)
    )


def _curve_positions(
    points: DataFrame, search: CurveSearchConfig, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``point`` with its ``positions`` on all curves."""
    sample = _embedding_matrix(
        _sample(points, search.grid_sample, search.seed)["embedding"]
    )
    rng = np.random.default_rng(search.seed)
    curves = [HilbertCurve.fit(sample, rng) for _ in range(search.curves)]

    @arrow_udf("array<long>")
    def compute_curve_keys(embeddings: pa.Array) -> pa.Array:
        vectors = _embedding_matrix(embeddings)
        keys = np.column_stack([curve.keys(vectors) for curve in curves])
        return arrays.list_array(keys.ravel(), np.arange(len(keys) + 1) * len(curves))

    # Break ties within a grid cell with a per-curve hash, so each curve orders those points differently.
    keyed = points.select(
        "point",
        "digest",
        posexplode(compute_curve_keys("embedding")).alias("curve", "key"),
    )
    keyed = scratch.store(
        keyed.select("curve", "key", xxhash64("curve", "digest").alias("lot"), "point")
    )
    ordered = with_global_position(keyed, ["curve", "key", "lot"], scratch)
    return scratch.store(
        ordered.groupBy("point").agg(
            sort_array(collect_list("position")).alias("positions")
        )
    )


def _brute_force(points: DataFrame, sample_queries: pa.Table, top_k: int) -> DataFrame:
    """Return the exact nearest neighbours of a small query sample, excluding each query's own point."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_block(sample_queries, batch, top_k)

    candidates = points.select("point", "ids", "embedding").mapInArrow(
        scan_partition, _CANDIDATE_SCHEMA
    )
    return _rank_neighbours(candidates, "query", top_k).filter("point != query")


def _needed_window(truth: DataFrame, places: DataFrame, recall: float) -> int:
    """Return the window radius that covers a ``recall`` fraction of the true neighbours on at least one curve."""
    query_positions = places.toDF("query", "ours").join(broadcast(truth), "query")
    pair_positions = places.join(broadcast(query_positions), "point")
    min_gap = array_min(zip_with("ours", "positions", lambda a, b: F.abs(a - b)))
    gaps = [row[0] for row in pair_positions.select(min_gap).collect()]
    return int(np.quantile(gaps or [0], recall, method="higher"))


def _search_windows(
    indexed_points: DataFrame, curves: range, window: int, top_k: int
) -> DataFrame:
    """Partition the given curves into blocks and search the blocks that overlap each query's window."""
    block_size = int(np.clip(window // 2, *_BLOCK_POINTS))
    positions = posexplode(F.slice("positions", curves.start + 1, len(curves))).alias(
        "curve", "position"
    )
    entries = indexed_points.select("point", "ids", "embedding", "asked", positions)

    def block_id(offset: int) -> Column:
        return floor((col("position") + offset) / block_size)

    def search_block(block_points: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema(
            {
                "query": pa.int64(),
                "point": pa.int64(),
                "vec_id": pa.int64(),
                "score": pa.float64(),
            }
        )
        return pa.Table.from_batches(
            _nearest_in_block(queries, block_points, top_k), schema
        )

    points = entries.select(
        "curve", block_id(0).alias("block"), "point", "ids", "embedding"
    )
    query_blocks = entries.filter("asked").withColumn(
        "near", explode(sequence(block_id(-window), block_id(window)))
    )
    queries = query_blocks.select("curve", "near", "point", "embedding").toDF(
        "on", "near", "point", "embedding"
    )
    return (
        points.groupBy("curve", "block")
        .cogroup(queries.groupBy("on", "near"))
        .applyInArrow(search_block, _CANDIDATE_SCHEMA)
    )


def _nearest_in_block(
    queries: pa.Table, block: pa.Table | pa.RecordBatch, top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest points in a block, with one row per vector id.

    Candidates are selected with a matrix product, allowing for floating-point error, then rescored exactly.
    """
    if len(queries) == 0 or len(block) == 0:
        return
    vectors = _embedding_matrix(block["embedding"])
    ids, id_offsets = arrays.list_parts(block["ids"])
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(top_k, len(block)) - 1
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(block))
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        query_vectors = _embedding_matrix(query_batch["embedding"])
        norm_sums = np.square(query_vectors).sum(axis=1)[:, None] + squared_norms
        approx_sq_dists = norm_sums - 2 * query_vectors @ vectors.T
        tolerance = norm_sums * (vectors.shape[1] + 4) * 2.0**-51
        upper_bound = np.partition(approx_sq_dists + tolerance, kth, axis=1)[
            :, kth, None
        ]
        query_indices, point_indices = np.nonzero(
            ~(approx_sq_dists - tolerance > upper_bound)
        )
        distances = np.sqrt(
            np.square(query_vectors[query_indices] - vectors[point_indices]).sum(axis=1)
        )
        id_counts = np.diff(id_offsets)[point_indices]
        yield pa.record_batch(
            {
                "query": np.repeat(
                    np.asarray(query_batch["point"])[query_indices], id_counts
                ),
                "point": np.repeat(
                    np.asarray(block["point"])[point_indices], id_counts
                ),
                "vec_id": ids[
                    arrays.concat_ranges(id_offsets[point_indices], id_counts)
                ],
                "score": np.repeat(distances, id_counts),
            }
        )


def _rank_neighbours(candidates: DataFrame, query: str, top_k: int) -> DataFrame:
    """Deduplicate each query's candidates by id and return the ``top_k`` nearest with their ``rank``."""
    deduped = candidates.groupBy(query, "vec_id").agg(
        F.min("score").alias("score"), min_by("point", "score").alias("point")
    )
    rank = row_number().over(Window.partitionBy(query).orderBy("score", "vec_id"))
    return deduped.withColumn("rank", rank).filter(col("rank") <= top_k)


def _recall(truth: DataFrame, nearest: DataFrame) -> float:
    total = truth.count()
    return (
        nearest.join(broadcast(truth), ["query", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )
