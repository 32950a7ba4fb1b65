"""Parquet writer configuration shared across the lake."""

from pyspark.sql import DataFrame, DataFrameWriter

from farelake.functions.geo import COORDINATES

# These columns rarely repeat a value. Parquet would build a dictionary for each, then fall back to plain encoding.
_HIGH_CARDINALITY_COLUMNS = (
    "key",
    "value",
    "pickup_datetime",
    *COORDINATES,
    "msg_offset",
    "msg_time",
)

_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}


def parquet_writer(df: DataFrame, compression: str = "snappy") -> DataFrameWriter:
    return df.write.format("parquet").options(compression=compression, **_WRITE_OPTIONS)
