"""Anomaly scoring for trips, to detect fraud and faulty meters.

Each trip has a few binned features, each conditioned on a context: fare given distance, distance
given pickup location, and so on. A feature's surprisal is the negative log2 of its value's relative
frequency in that context. Numeric features add one bit per bin between the value and the context
mean. This extends histogram-based outlier scores (Goldstein and Dengel, 2012) with conditioning,
so a typical fare and a typical distance still score highly if the combination is unusual.
The method is unsupervised, and missing or implausible values are simply treated as rare values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    signum,
    struct,
    when,
    xxhash64,
)

from farelake.functions.clock import utc_date, utc_hour, utc_weekday
from farelake.functions.fares import is_finite
from farelake.functions.geo import (
    DROPOFF,
    PICKUP,
    Point,
    has_usable_endpoints,
    distance_km,
    pack_cell,
)
from farelake.operators.frames import add_codegen_barrier
from farelake.workspace import materialize

DISTRICTS_PER_DEGREE = 20

# Maps each feature to the context it is conditioned on. _with_features adds a column for both.
FEATURE_CONTEXTS = {
    "fare": "distance",
    "distance": "pickup",
    "pickup": "anywhere",
    "dropoff": "anywhere",
    "hour": "weekday",
    "delay": "anywhere",
    "passengers": "anywhere",
}
NUMERIC_FEATURES = ("fare", "distance", "delay", "passengers")

# Maximum number of (feature, context, value) cases to broadcast, at 16 bytes each.
COMMON_CASES = 500_000

_NULL_SENTINEL = -(2**63)


def anomaly_scores(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` (bits of surprisal above the average trip) and ``main_reason`` (the top feature).

    The most frequent cases are broadcast, so most trips are scored without a shuffle. Only trips with a rare
    case, such as outlier coordinates, are joined to the full table, and rare join keys cannot cause skew.
    """
    features = _with_features(trips)
    surprisals = materialize(_surprisal_scores(features))
    common_cases = broadcast(
        materialize(
            surprisals.orderBy(desc("trips"), "case").limit(COMMON_CASES).drop("trips")
        )
    )
    for feature in FEATURE_CONTEXTS:
        features = features.withColumn("_case", xxhash64(*_case(feature)))
        features = features.join(common_cases.toDF("_case", feature), "_case", "left")

    is_scored = sum(col(feature) for feature in FEATURE_CONTEXTS).isNotNull()
    unscored = features.filter(~is_scored)
    for feature in FEATURE_CONTEXTS:
        # If this feature is already scored, avoid skew by joining on a hash of all features, one of which is rare.
        salt_key = xxhash64(*(f"_{name}" for name in FEATURE_CONTEXTS))
        unscored = unscored.withColumn(
            "_case",
            when(isnull(feature), xxhash64(*_case(feature))).otherwise(salt_key),
        )
        unscored = unscored.join(
            surprisals.select("case", "bits").toDF("_case", "_bits"), "_case", "left"
        )
        unscored = unscored.withColumn(feature, coalesce(feature, "_bits")).drop(
            "_bits"
        )
    features = features.filter(is_scored).unionByName(unscored)

    score = sum(col(feature) for feature in FEATURE_CONTEXTS)
    top_feature = greatest(
        *(
            struct(col(name).alias("bits"), lit(name).alias("name"))
            for name in FEATURE_CONTEXTS
        )
    )
    main_reason = when(score > 0, top_feature["name"])
    return features.select(
        *trips.columns, score.alias("anomaly_score"), main_reason.alias("main_reason")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    """Add an integer column, prefixed with an underscore, for each feature and context."""
    numeric_features = {
        "fare": col("fare_amount"),
        "distance": when(has_usable_endpoints(), distance_km()),
        "delay": datediff(col("date").cast("date"), utc_date("pickup_datetime")),
        "passengers": col("passenger_count"),
    }
    binned_features = {
        **{name: _log_bin(col(f"_{name}")) for name in numeric_features},
        "pickup": _district_id(PICKUP),
        "dropoff": _district_id(DROPOFF),
        "hour": utc_hour("pickup_datetime"),
        "weekday": utc_weekday("pickup_datetime"),
        "anywhere": lit(0),
    }
    numeric_df = add_codegen_barrier(
        trips.withColumns(
            {
                f"_{name}": value.cast("double")
                for name, value in numeric_features.items()
            }
        )
    )
    feature_columns = {
        f"_{name}": coalesce(value.cast("long"), lit(_NULL_SENTINEL))
        for name, value in binned_features.items()
    }
    return add_codegen_barrier(numeric_df.withColumns(feature_columns))


def _surprisal_scores(features: DataFrame) -> DataFrame:
    """Return the surprisal above the feature mean (``bits``) and the number of ``trips`` per ``_case`` hash."""
    cases = features.select(
        inline(array(*(struct(*_case(feature)) for feature in FEATURE_CONTEXTS)))
    )
    counts = materialize(cases.groupBy("aspect", "context", "value").count())

    is_numeric = col("aspect").isin(
        [list(FEATURE_CONTEXTS).index(feature) for feature in NUMERIC_FEATURES]
    )
    numeric_bin = when(is_numeric & (col("value") != _NULL_SENTINEL), col("value"))
    context_stats = counts.groupBy("aspect", "context").agg(
        F.sum("count").alias("total"), _weighted_mean(numeric_bin).alias("usual")
    )
    bits = log2(col("total") / col("count")) + coalesce(
        F.abs(numeric_bin - col("usual")), lit(0.0)
    )
    raw_scores = counts.join(context_stats, ["aspect", "context"]).withColumn(
        "bits", bits
    )

    means = raw_scores.groupBy("aspect").agg(_weighted_mean(col("bits")).alias("mean"))
    with_means = raw_scores.join(
        broadcast(means), "aspect"
    )  # Safe to broadcast: one row per feature.
    excess = greatest(col("bits") - col("mean"), lit(0.0))
    by_case = with_means.groupBy(xxhash64("aspect", "context", "value").alias("case"))
    return by_case.agg(F.min(excess).alias("bits"), F.sum("count").alias("trips"))


def _case(feature: str) -> list[Column]:
    """Return the columns that identify a case: feature index, context and value."""
    feature_index = lit(list(FEATURE_CONTEXTS).index(feature))
    context = col(f"_{FEATURE_CONTEXTS[feature]}")
    return [
        feature_index.alias("aspect"),
        context.alias("context"),
        col(f"_{feature}").alias("value"),
    ]


def _weighted_mean(value: Column) -> Column:
    """Return the mean of ``value`` weighted by the ``count`` column, ignoring nulls."""
    return F.sum(value * col("count")) / F.sum(when(value.isNotNull(), col("count")))


def _log_bin(value: Column) -> Column:
    """Return a signed logarithmic bin, with two bins per doubling and a separate bin for zero."""
    return when(is_finite(value), signum(value) * ceil(log2(F.abs(value) + 1) * 2))


def _district_id(point: Point) -> Column:
    return when(
        point.usable(), pack_cell(*point.cell("district", DISTRICTS_PER_DEGREE))
    )
