"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of words. As many complete epochs as fit are taken first. The rest is a weighted
sample without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key that is
divided by its quality, and documents are taken in the order of their keys until the budget is used.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    md5,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)

from farelake.llm.frames import (
    WORD,
    doc_id,
    with_global_position,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from farelake.operators.joins import lookup_join
from farelake.workspace import materialize, materialize_and_count, scratch_space

_LEAST_QUALITY, _MOST_QUALITY = 1e-12, 1e12


def word_count() -> Column:
    """The runs of characters other than ASCII white space in ``text``; 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def plain_text_score() -> Column:
    """A quality weight that needs no model: 1 for plain prose, halved by each symbol or ``!`` in 20 characters."""
    text = text_or_empty()
    return F.pow(
        0.5,
        20.0 * regexp_count(text, lit("[#*$%&|<>!]")) / greatest(length(text), lit(1)),
    )


def exponential_key(quality: Column, seed: int) -> Column:
    """A document's place in the draw: an exponential variate from a hash of its id and text, over its quality."""
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), doc_id(), text_or_empty()), 12) + 0.5
    ) / 2.0**52
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_LEAST_QUALITY))
    return -log(uniform) / least(weight, lit(_MOST_QUALITY))


def cyclic_source_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Each ``source`` with a ``weight``, which repeats the pattern over the sources by code point, null last."""
    with scratch_space(docs.sparkSession) as scratch:
        sources = docs.select(col("source").cast("string")).distinct()
        ordered = with_global_position(sources, [asc_nulls_last("source")], scratch)
        weight = get(
            lit(list(map(float, pattern))), (col("position") % len(pattern)).cast("int")
        )
        return materialize(ordered.select("source", weight.alias("weight")))


class MixPlan:
    """The plan for mixing documents that have ``doc_id``, ``text`` and ``source``. Making it runs the job.

    ``weights`` has a ``weight`` per ``source``. The sources share ``volume`` times the words of the corpus by
    weight, but none gives over ``max_epochs`` times its own words; the others share the excess. A source
    misses its target by at most half a document. ``quality``, by default ``plainness``, is a column of
    the documents. Keys are hashes of ``seed``, id and text, so reruns agree however the rows are partitioned.

    Null is a source like any other. A source whose weight is missing, null or not positive is left out, and
    weights that are listed twice add up. A quality that is null, NaN or not positive sorts last. Documents
    without words, as with a null or empty text, are never taken. A text of any length is taken whole or not
    at all. Rows with equal keys, such as repeated rows, each count and are taken together. A null id is
    hashed like any other, other columns play no role, and an empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        quality: Column | None = None,
        volume: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
    ) -> None:
        self._docs = docs
        self._key = exponential_key(
            plain_text_score() if quality is None else quality, seed
        )
        keyed = docs.select(
            doc_id(), _source_id(), self._key.alias("key"), word_count().alias("size")
        )
        self._sizes, count = materialize_and_count(keyed)
        # The logarithm of a key has a density below 1/e whatever the qualities are. So with this resolution,
        # both a source's bands and the documents in one of them are of the order of the root of the count.
        self._band = floor(log("key") * (1 + math.isqrt(count) // 4))
        with scratch_space(docs.sparkSession) as scratch:
            bands = self._sizes.groupBy("source_id", self._band.alias("band")).agg(
                F.sum("size").alias("size")
            )
            bands = scratch.store(_with_prefix_sums(bands, "band"))
            sources = scratch.store(_source_sizes_and_weights(bands, weights))
            budgets = scratch.store(
                _cutoff_bands(_with_targets(sources, volume, max_epochs), bands)
            )
            self._cuts = materialize(
                budgets.join(self._last_keys(budgets), "source_id", "left")
            )

    def allotments(self) -> DataFrame:
        """Per row: ``doc_id``, its ``size``, its source's ``source_size`` and ``target``, ``taken`` and ``copies``."""
        copies = self._copies(col("size") > 0)
        return lookup_join(self._sizes, self._cuts, ["source_id"], "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * copies).alias("taken"),
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """The mix itself: each row as often as it is taken, with its own columns unchanged."""
        rows = wrap_rows(
            self._docs,
            source_id=_source_id(),
            key=self._key,
            has_words=text_or_empty().rlike(WORD),
        )
        repeats = explode(array_repeat(lit(0), self._copies(col("has_words"))))
        return unwrap_rows(
            lookup_join(rows, self._cuts, ["source_id"], "key").select("row", repeats)
        )

    def _last_keys(self, budgets: DataFrame) -> DataFrame:
        """Sort only the band in which a source's budget runs out, and find the ``last_key`` that is taken."""
        on_edge = lookup_join(self._sizes, budgets, ["source_id"], "key").filter(
            self._band == col("last_band")
        )
        keys = on_edge.groupBy("source_id", "room", "key").agg(
            F.sum("size").alias("size")
        )
        fitting = _with_prefix_sums(keys, "key").filter(
            col("before") + col("size") / 2 < col("room")
        )
        return fitting.groupBy("source_id").agg(F.max("key").alias("last_key"))

    def _copies(self, has_words: Column) -> Column:
        sampled = (self._band < col("last_band")) | (col("key") <= col("last_key"))
        return (
            when(has_words, col("epochs") + when(sampled, 1).otherwise(0))
            .otherwise(0)
            .cast("int")
        )


def _source_id() -> Column:
    """A key of bounded width that, unlike a null source, can be joined on."""
    return unhex(coalesce(md5(col("source").cast("string")), lit(""))).alias(
        "source_id"
    )


def _with_prefix_sums(rows: DataFrame, order: str) -> DataFrame:
    running = (
        Window.partitionBy("source_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumn("before", F.sum("size").over(running) - col("size"))


def _source_sizes_and_weights(bands: DataFrame, weights: DataFrame) -> DataFrame:
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    summed = weights.groupBy(_source_id()).agg(F.sum(weight).alias("weight"))
    sizes = bands.groupBy("source_id").agg(F.sum("size").alias("source_size"))
    return sizes.join(summed, "source_id", "left").fillna(0.0, "weight")


def _with_targets(sources: DataFrame, volume: float, max_epochs: int) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its ceiling."""
    ceiling = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        full = weight * level >= ceiling
        sums = (
            F.sum("source_size"),
            F.sum(when(full, ceiling)),
            F.sum(when(~full, weight)),
        )
        words, given, free_weight = (value or 0 for value in sources.agg(*sums).first())
        raised = (volume * words - given) / free_weight if free_weight else level
        if raised <= level:
            return sources.withColumn(
                "target", least(ceiling.cast("double"), weight * level)
            )
        level = raised


def _cutoff_bands(targets: DataFrame, bands: DataFrame) -> DataFrame:
    """Per source: its complete ``epochs``, the ``last_band`` that the sample reaches, and the ``room`` left there."""
    epochs = floor(col("target") / greatest("source_size", lit(1)))
    room = col("target") - epochs * col("source_size") - col("before")
    runs_out = (col("source_id") == col("banded")) & (room >= 0) & (room < col("size"))
    return targets.join(
        bands.withColumnRenamed("source_id", "banded"), runs_out, "left"
    ).select(
        "source_id",
        "source_size",
        "target",
        epochs.alias("epochs"),
        col("band").alias("last_band"),
        room.alias("room"),
    )
