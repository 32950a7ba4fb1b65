"""Fare prediction from a trip's pickup time, locations and passenger count."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    cos,
    current_timestamp,
    greatest,
    lit,
    pmod,
    radians,
)

from farelake.analytics.tariffs import FareLine, plausible_trips
from farelake.functions.clock import utc_hour, utc_weekday
from farelake.functions.fares import has_pickup_time
from farelake.functions.geo import COORDINATES, DROPOFF, PICKUP
from farelake.operators.frames import create_local_dataframe
from farelake.sources.folders import Folder

TREE_DEPTH = 8
MIN_TRIPS_PER_LEAF = 25


def select_model_trips(trips: DataFrame) -> DataFrame:
    """Return the trips eligible for training and evaluation, with their ``distance_km``."""
    return plausible_trips(trips.filter(has_pickup_time()))


@dataclass(frozen=True)
class FareModel:
    """A linear regression of fare on distance, multiplied by a correction factor from a regression tree.

    The linear model captures the continuous part of the tariff, which a tree fits poorly. The tree captures
    step effects: night and rush-hour surcharges, flat fares to certain destinations, and detours by heading.
    """

    line: FareLine
    tree: DecisionTreeRegressionModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> FareModel:
        """Train on the output of ``select_model_trips``. If it is empty, the model predicts null."""
        training = select_model_trips(trips)
        linear_model = FareLine.fit(training)
        if linear_model.per_km is None and training.isEmpty():
            return cls(linear_model, None)
        examples = _with_features(training, linear_model).select(
            "features", (col("fare_amount") / col("line_fare")).alias("label")
        )
        regressor = DecisionTreeRegressor(
            maxDepth=TREE_DEPTH, minInstancesPerNode=MIN_TRIPS_PER_LEAF, seed=0
        )
        return cls(linear_model, regressor.fit(examples))

    @classmethod
    def load(cls, folder: Folder) -> FareModel:
        tree_folder = folder / "tree"
        tree = (
            DecisionTreeRegressionModel.load(tree_folder.path)
            if tree_folder.exists()
            else None
        )
        return cls(FareLine.load(folder / "line"), tree)

    def save(self, folder: Folder) -> None:
        self.line.save(folder / "line")
        if self.tree is not None:
            self.tree.save((folder / "tree").path)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_fare`` to trips that have a pickup time and a ``distance_km``."""
        if self.tree is None:
            return trips.withColumn("predicted_fare", lit(None).cast("double"))
        predictions = self.tree.transform(_with_features(trips, self.line))
        return predictions.select(
            *trips.columns,
            (col("line_fare") * col("prediction")).alias("predicted_fare"),
        )

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the mean absolute errors of the ``model`` and linear baseline (``line``) on ``predict`` output."""
        fare = col("fare_amount")
        metrics = predictions.agg(
            avg(F.abs(col("predicted_fare") - fare)).alias("model"),
            avg(F.abs(self.line.fare(col("distance_km")) - fare)).alias("line"),
        )
        return metrics.first().asDict()

    def record_errors(
        self, predictions: DataFrame, folder: Folder
    ) -> dict[str, float | None]:
        """Append the ``errors`` and an evaluation timestamp to the ``test_errors`` table in the model folder."""
        errors = self.errors(predictions)
        metrics = create_local_dataframe(
            folder.spark,
            [(errors["model"], errors["line"])],
            "model double, line double",
        )
        metrics.withColumn("tested_at", current_timestamp()).write.parquet(
            (folder / "test_errors").path, mode="append"
        )
        return errors


def _with_features(trips: DataFrame, linear_model: FareLine) -> DataFrame:
    delta_north = col(DROPOFF.latitude) - col(PICKUP.latitude)
    delta_east = (col(DROPOFF.longitude) - col(PICKUP.longitude)) * cos(
        radians(PICKUP.latitude)
    )
    derived_features = {
        "hour": utc_hour("pickup_datetime"),
        "weekday": utc_weekday("pickup_datetime"),
        "passengers": coalesce("passenger_count", lit(0)),
        # On a square street grid, the detour factor repeats every 90 degrees.
        "heading": pmod(atan2(delta_north, delta_east), math.pi / 2),
    }
    # The lower bound keeps the ratio of actual to linear fare, and so every prediction, finite and positive.
    linear_fare = greatest(linear_model.fare(col("distance_km")), lit(1.0))
    assembler = VectorAssembler(
        inputCols=["distance_km", *COORDINATES, *derived_features], outputCol="features"
    )
    return assembler.transform(
        trips.withColumns({**derived_features, "line_fare": linear_fare})
    )
