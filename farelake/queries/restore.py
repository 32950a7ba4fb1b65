"""Restore a snapshot's tables into a working lake."""

from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from farelake.operators.frames import run_concurrently
from farelake.sources.lake import Lake
from farelake.sources.raw import RawLayer
from farelake.sources.snapshot import Snapshot
from farelake.workspace import create_workspace


def restore_lake(
    spark: SparkSession, sf_dir: str, *layers: Literal["raw", "flat", "silver", "gold"]
) -> Lake:
    """Create a lake in a new workspace and populate the given layers. Gold is restored from silver.

    The raw layer is written compressed, as it would otherwise be several times the size of its source table.
    """
    snapshot = Snapshot(spark, sf_dir)
    lake = Lake(create_workspace(spark))
    sources = {
        "raw": snapshot.payloads,
        "flat": snapshot.flat_lines,
        "silver": snapshot.trips,
        "gold": snapshot.trips,
    }

    def restore_layer(layer: str) -> None:
        df = sources[layer].read().withColumnRenamed("json_line", "value")
        target = (
            RawLayer(lake.raw.folder, compressed=True)
            if layer == "raw"
            else getattr(lake, layer)
        )
        target.append(df, gather=False)

    run_concurrently(spark, *(partial(restore_layer, layer) for layer in layers))
    return lake
