"""Find near-duplicate pairs and groups with an exact Jaccard self-join on word shingles.

Implements PPJoin+ (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, two sets can
reach the threshold only if their prefixes share a token. Sets are joined on prefix tokens, the length,
positional and suffix filters prune the candidate pairs, and each remaining pair is verified once.

A near-duplicate group has a quadratic number of edges, but a linear number is enough to connect it. Exact
duplicates are therefore collapsed into one set, and each set is first compared with a single leader that shares
a prefix token. A final join then covers every pair that is not yet connected, so the groups are still exact.
"""

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.frames import (
    WORD,
    doc_id,
    add_package_to_worker_path,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.llm.shingles import build_ordered_sets
from farelake.operators.frames import evaluate_once
from farelake.operators.graphs import connected_components
from farelake.operators.joins import lookup_join, salted_join
from farelake.workspace import ScratchSpace, materialize, scratch_space

# Repeat the leader pass while the final join could produce more than this many pairs per prefix token.
_PAIRS_PER_TOKEN = 16

# Number of hash buckets (cells) per token and group in the final join.
_CELLS = 32

# Number of preceding tokens stored with each prefix entry, used to skip pairs that match on an earlier token.
_LOOKBACK = 6

_SUFFIX_PIVOTS = 16


class SimilarityJoinResult(NamedTuple):
    """Result of a similarity join. Identical texts form a class, identified by its smallest document id.

    ``pairs`` has one row per matching pair of classes: ``class_id`` <= ``other_class_id``, the number of shared
    shingles ``n_common``, and ``similarity``. ``members`` has one row per document: ``doc_id``, ``class_id``,
    ``n_shingles``, and ``n_links``, the number of other rows it matches, including its exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of
    shingles of ``shingle_words`` words, or by a single shingle if it has fewer words. Two documents match if
    their Jaccard similarity is at least ``percent`` percent. Shingles are compared by hashes of 55 bits or more.

    A text that is null or has no words has an empty set and matches nothing. Texts are not truncated, so memory
    use scales with the longest one. Matching depends only on the text: duplicate rows get identical results,
    and a row with a null id matches like any other, but ``component_id`` is null only if the component has no
    other id. Other columns are ignored, and empty input returns no rows.
    """
    labels = _cluster_texts(docs, shingle_words, percent)
    doc_digests = materialize(docs.select(doc_id(), _digest()))
    component_id = when(col("size") > 0, col("first.id")).otherwise(col("doc_id"))
    return salted_join(doc_digests, labels, ["digest"], "doc_id").select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each group, as defined by ``find_near_duplicate_groups``.

    Ties on id are broken by the smallest SHA-256 of the text, and only one row is kept per group. Rows without
    words are always kept. Columns are unchanged.
    """
    labels = _cluster_texts(docs, shingle_words, percent)
    canonical_keys = labels.filter("size > 0 AND digest = first.digest").select("first")
    has_words = text_or_empty().rlike(WORD)
    keyed_docs = wrap_rows(
        docs.filter(has_words), first=_dedup_sort_key(doc_id(), _digest())
    )
    tie_breaker = xxhash64(col("row").dropFields("text").cast("string"))
    deduped = keyed_docs.groupBy("first").agg(min_by("row", tie_breaker).alias("row"))
    return unwrap_rows(
        deduped.join(canonical_keys, "first", "left_semi")
        .select("row")
        .union(wrap_rows(docs.filter(~has_words)))
    )


def find_near_duplicate_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> SimilarityJoinResult:
    """Return every near-duplicate pair with its Jaccard similarity.

    Exact duplicates add no pairs, but n distinct, mutually similar texts produce n(n - 1)/2 of them, so
    ``find_near_duplicate_groups`` is much cheaper if only the groups are needed. Rows with a null id are
    excluded, and different texts with the same id form separate classes that may share a ``class_id``. All
    other cases are handled as in ``find_near_duplicate_groups``.
    """
    docs = docs.filter(doc_id().isNotNull())
    with scratch_space(docs.sparkSession) as scratch:
        texts, prefix_join = _build_prefix_join(docs, shingle_words, percent, scratch)
        doc_digests = scratch.store(docs.select(doc_id(), _digest()))
        copy_counts = doc_digests.groupBy("digest").agg(F.count("*").alias("copies"))
        classes = scratch.store(
            texts.withColumnRenamed("doc_id", "class_id").join(copy_counts, "digest")
        )
        edges = scratch.store(
            _join_pair_sets(scratch.store(prefix_join.links()), classes.drop("digest"))
        )

        endpoints = edges.select("id", "other_copies").union(
            edges.select("other_id", "copies")
        )
        neighbor_counts = endpoints.groupBy("id").agg(
            F.sum("other_copies").alias("partners")
        )
        n_links = expr("coalesce(partners, 0) + if(size > 0, copies - 1, 0)").alias(
            "n_links"
        )
        members = salted_join(
            doc_digests,
            classes.join(neighbor_counts, "id", "left"),
            ["digest"],
            "doc_id",
        )
        members = members.select(
            "doc_id", "class_id", col("size").alias("n_shingles"), n_links
        )
        pairs = edges.select(
            least("class_id", "other_class_id").alias("class_id"),
            greatest("class_id", "other_class_id").alias("other_class_id"),
            "n_common",
            expr("n_common / (size + other_size - n_common)").alias("similarity"),
        )
        return SimilarityJoinResult(materialize(pairs), materialize(members))


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _dedup_sort_key(id_: Column, digest: Column) -> Column:
    return struct(
        id_.isNull().alias("unnamed"), id_.alias("id"), digest.alias("digest")
    )


def _cluster_texts(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Return each distinct text's ``digest``, set ``size``, and the key of its group's ``first`` document."""
    with scratch_space(docs.sparkSession) as scratch:
        texts, prefix_join = _build_prefix_join(docs, shingle_words, percent, scratch)
        grouped = _with_groups(texts, prefix_join.groups())
        canonical_keys = grouped.groupBy("group").agg(
            F.min(_dedup_sort_key(col("doc_id"), col("digest"))).alias("first")
        )
        return materialize(
            salted_join(grouped, canonical_keys, ["group"], "id").select(
                "digest", "size", "first"
            )
        )


def _build_prefix_join(
    docs: DataFrame, shingle_words: int, percent: int, scratch: ScratchSpace
) -> tuple[DataFrame, "_PrefixJoin"]:
    """Return the distinct texts and a prefix join over their shingle sets.

    Each text has its surrogate ``id`` in the join, its ``digest``, its smallest ``doc_id`` and its set ``size``.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 100 percent, and shingles need a word"
        )
    add_package_to_worker_path(docs.sparkSession)
    with scratch_space(docs.sparkSession) as text_scratch:
        texts = text_scratch.store(_distinct_texts(docs))
        sets = build_ordered_sets(texts, shingle_words, percent, scratch)
        texts = scratch.store(
            texts.select("id", "digest", "doc_id").join(sets.select("id", "size"), "id")
        )
    return texts, _PrefixJoin(sets.filter(size("tokens") > 0), percent, scratch)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    distinct = docs.groupBy(_digest()).agg(
        first(text_or_empty()).alias("text"), F.min(doc_id()).alias("doc_id")
    )
    return distinct.withColumns(
        {"id": monotonically_increasing_id(), "bytes": octet_length("text")}
    )


def _with_groups(sets: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Add a ``group`` column, defaulting to the set's own id if it is not in ``groups``."""
    if groups is None:
        return sets.withColumn("group", col("id"))
    return sets.join(groups, "id", "left").withColumn("group", coalesce("group", "id"))


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    """Prefix all columns except the join keys with ``other_``, for use as the right side of a join."""
    return df.select(
        *(
            col(name).alias(name if name in join_keys else f"other_{name}")
            for name in df.columns
        )
    )


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    return salted_join(
        salted_join(pairs, sets, ["id"], "other_id"),
        _with_other_prefix(sets),
        ["other_id"],
        "id",
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered_ids = least("id", "other_id").alias("id"), greatest("id", "other_id").alias(
        "other_id"
    )
    return pairs.select(*ordered_ids).distinct()


def _common_preceding_tokens() -> Column:
    """Return an aggregate of the tokens that all entries have at the same offset from the end of ``before``."""
    tokens = (
        coalesce(try_element_at("before", lit(-1 - offset)), lit(-1))
        for offset in range(_LOOKBACK)
    )
    return array_compact(
        array(*(when(F.min(t) == F.max(t), nullif(F.min(t), lit(-1))) for t in tokens))
    )


class _PrefixJoin:
    """Prefix-filtered self-join that tracks the groups connected and the pairs verified so far."""

    def __init__(self, sets: DataFrame, percent: int, scratch: ScratchSpace) -> None:
        self._sets = sets
        self._percent = percent
        self._scratch = scratch
        self._groups: DataFrame | None = None
        self._verified: list[DataFrame] = []

    def groups(self) -> DataFrame | None:
        """Return the ``id`` and ``group`` of every set that has a match, or None if there are no matches."""
        entries = self._prefix_entries()
        pair_budget = _PAIRS_PER_TOKEN * entries.count()
        previous_bound = float("inf")
        for attempt in count():
            self._link(self._leader_pairs(entries, attempt))
            entries, pair_bound = self._contested(self._prefix_entries())
            if pair_bound <= pair_budget or pair_bound > previous_bound / 2:
                break
            previous_bound = pair_bound
        if pair_bound:
            self._link(self._unconnected_pairs(entries))
        return self._groups

    def links(self) -> DataFrame:
        """Return ``id``, ``other_id`` and the overlap ``n_common`` for every pair that reaches the threshold."""
        entries = self._scratch.store(
            self._prefix_entries().drop("group", "centrality")
        )
        candidates = salted_join(
            entries,
            _with_other_prefix(entries.filter(self._is_indexed()), "token"),
            ["token"],
            "id",
        )
        pairs = _deduplicate_pairs(
            candidates.filter("id != other_id").filter(
                self._is_plausible() & self._length_filter()
            )
        )
        return self._similar(self._scratch.store(pairs)).select(
            "id", "other_id", "n_common"
        )

    def _prefix_entries(self) -> DataFrame:
        """Return one row per set and prefix ``token``.

        ``rest`` counts the tokens from this one onward, and ``before`` holds up to ``_LOOKBACK`` preceding tokens.
        """
        min_overlap = expr(f"(size * {self._percent} + 99) div 100")
        prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
        sets = self._sets.select(
            "id",
            "size",
            "centrality",
            size("tokens").alias("shared"),
            prefix.alias("prefix"),
        )
        entries = _with_groups(sets, self._groups).select(
            "*", posexplode("prefix").alias("place", "token")
        )
        remaining = expr("shared - place").alias("rest")
        preceding = expr(
            f"slice(prefix, greatest(place - {_LOOKBACK}, 0) + 1, least(place, {_LOOKBACK}))"
        )
        return entries.select(
            "token",
            "id",
            "group",
            "size",
            "centrality",
            remaining,
            preceding.alias("before"),
        )

    def _can_overlap(self, remaining: Column, total_size: Column) -> Column:
        return (
            remaining.cast("long") * (100 + self._percent) >= total_size * self._percent
        )

    def _is_indexed(self) -> Column:
        """Check whether a token is in the index prefix, the shorter prefix needed for a pair's smaller set."""
        return self._can_overlap(col("rest"), 2 * col("size"))

    def _positional_filter(self) -> Column:
        """Check that both sets have enough tokens from their first common one onward for the required overlap."""
        return self._can_overlap(
            least("rest", "other_rest"), col("size") + col("other_size")
        )

    def _length_filter(self) -> Column:
        return 100 * least("size", "other_size") >= self._percent * greatest(
            "size", "other_size"
        )

    def _is_plausible(self) -> Column:
        """Check whether a token match against another set's index prefix should produce a candidate pair.

        Pairs that share an earlier token are skipped, since they also join on that token, where the
        filters are no stricter.
        """
        is_first_match = ~arrays_overlap("before", "other_before")
        return (
            (col("other_size") <= col("size"))
            & self._positional_filter()
            & is_first_match
        )

    def _leader_pairs(self, entries: DataFrame, attempt: int) -> DataFrame:
        """Pair each set with the highest-scoring leader of its prefix tokens.

        A token's leader is the most central set containing it on the first attempt, and a random one after that.
        """
        random_score = shiftrightunsigned(xxhash64("id", lit(attempt)), 32)
        score = (
            random_score
            if attempt
            else shiftleft((col("centrality") * 2**20).cast("long"), 32) + random_score
        )
        leader_cols = (
            max_by(name, "merit").alias(name)
            for name in ("id", "group", "size", "rest", "merit")
        )
        leaders = _with_other_prefix(
            entries.withColumn("merit", score).groupBy("token").agg(*leader_cols),
            "token",
        )
        candidates = salted_join(entries, leaders, ["token"], "id").filter(
            "group != other_group"
        )
        best_leader = max_by("other_id", "other_merit").alias("other_id")
        return (
            candidates.filter(self._length_filter() & self._positional_filter())
            .groupBy("id")
            .agg(best_leader)
        )

    def _contested(self, entries: DataFrame) -> tuple[DataFrame, float]:
        """Return the entries whose token occurs in multiple groups, and an upper bound on cross-group pairs."""
        entry_count = F.count("*").cast("double")
        indexed_count = count_if(self._is_indexed())
        by_group = entries.groupBy("token", "group").agg(
            entry_count.alias("holders"), indexed_count.alias("indexed")
        )
        tokens = by_group.groupBy("token").agg(
            expr("count(*) > 1 AND sum(indexed) > 0").alias("contested"),
            expr("sum(holders) * sum(indexed) - sum(holders * indexed)").alias("pairs"),
        )
        tokens = self._scratch.store(
            tokens.filter("contested").select("token", "pairs")
        )
        cross_group_entries = self._scratch.store(
            lookup_join(entries, tokens.select("token"), ["token"], "id")
        )
        return cross_group_entries, tokens.agg(F.sum("pairs")).first()[0] or 0

    def _unconnected_pairs(self, entries: DataFrame) -> DataFrame:
        """Return every cross-group pair that passes the filters, with occasional duplicates.

        Each set is joined to the cells (hash buckets) of other groups first, and only then to their members.
        This avoids generating the pairs within a large group.
        """
        cell = xxhash64("token", "group", pmod(xxhash64("id"), lit(_CELLS)))
        indexed = entries.filter(self._is_indexed()).withColumn("cell", cell)
        cells = indexed.groupBy("token", "cell", "group").agg(
            F.max("rest").alias("rest"),
            F.min("size").alias("size"),
            _common_preceding_tokens().alias("before"),
        )
        is_candidate = self._is_plausible()
        probes = salted_join(
            entries, _with_other_prefix(cells, "token", "cell"), ["token"], "id"
        ).filter("group != other_group")
        probes = self._scratch.store(
            probes.filter(is_candidate).select("cell", "id", "size", "rest", "before")
        )
        members = _with_other_prefix(
            indexed.select("cell", "id", "size", "rest", "before"), "cell"
        )
        return salted_join(probes, members, ["cell"], "id").filter(
            is_candidate & self._length_filter()
        )

    def _link(self, pairs: DataFrame) -> None:
        """Verify the candidate pairs not yet checked, and merge the groups of those that match."""
        pairs = _deduplicate_pairs(pairs)
        for verified_pairs in self._verified:
            pairs = pairs.join(verified_pairs, ["id", "other_id"], "left_anti")
        pairs, pair_count = self._scratch.store_and_count(pairs)
        if pair_count == 0:
            return
        self._verified.append(pairs)
        linked_groups = self._similar(pairs).select(
            col("group").alias("a"), col("other_group").alias("b")
        )
        edges, edge_count = self._scratch.store_and_count(linked_groups)
        if edge_count == 0:
            return

        components = connected_components(edges).toDF("group", "component")
        merged_groups = components.toDF("id", "group")
        if self._groups is not None:
            members = self._groups.join(merged_groups, "id", "left_anti")
            relabeled = lookup_join(members, components, ["group"], "id", "left")
            merged_groups = self._scratch.store(
                merged_groups.union(
                    relabeled.select("id", coalesce("component", "group"))
                )
            )
        self._groups = merged_groups

    def _similar(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that reach the threshold, with their sets, groups and overlap ``n_common``."""
        percent = self._percent

        @arrow_udf("long")
        def verify_overlap(
            ours: pa.Array, theirs: pa.Array, total_sizes: pa.Array
        ) -> pa.Array:
            min_overlaps = -(-np.asarray(total_sizes) * percent // (100 + percent))
            overlaps = map(
                sufficient_overlap,
                ours.to_numpy(False),
                theirs.to_numpy(False),
                min_overlaps,
            )
            return pa.array(list(overlaps), pa.int64())

        pair_sets = _join_pair_sets(
            pairs, _with_groups(self._sets.select("id", "size", "tokens"), self._groups)
        )
        overlap = evaluate_once(
            verify_overlap("tokens", "other_tokens", col("size") + col("other_size"))
        )
        return pair_sets.select("*", overlap.alias("n_common")).filter(
            "n_common IS NOT NULL"
        )


def sufficient_overlap(ours: np.ndarray, theirs: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sets sorted in ascending order, or None if it is below ``needed``."""
    if suffix_bound(ours, theirs) < needed:
        return None
    overlap = int(
        np.count_nonzero(
            theirs.take(np.searchsorted(theirs, ours), mode="clip") == ours
        )
    )
    return overlap if overlap >= needed else None


def suffix_bound(ours: np.ndarray, theirs: np.ndarray) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both sets are split at the same pivots. Each pair of segments can overlap by at most the shorter one's length.
    """
    pivot_indices = np.arange(0, len(ours), len(ours) // _SUFFIX_PIVOTS + 1)
    our_segment_sizes = np.diff(pivot_indices, append=len(ours))
    their_segment_sizes = np.diff(
        np.searchsorted(theirs, ours[pivot_indices]), append=len(theirs)
    )
    return int(np.minimum(our_segment_sizes, their_segment_sizes).sum())
