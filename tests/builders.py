"""Builders for test input data. All trips and keys are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.schemas import (
    DATED_TRIP_SCHEMA,
    MESSAGE_SCHEMA,
    PAYLOAD_SCHEMA,
    REQUEST_SCHEMA,
    TRIP_FIELDS,
)
from farelake.sources.folders import Folder

MONDAY = "2025-03-03"
TUESDAY = "2025-03-04"
WEDNESDAY = "2025-03-05"
NOON = datetime(2025, 3, 3, 12)


def make_timestamp(**offset: float) -> datetime:
    """Return a timestamp relative to Monday noon. All naive timestamps are UTC."""
    return NOON + timedelta(**offset)


def make_trip(key: str | None = "a", **changes) -> dict:
    defaults = {
        "key": key,
        "fare_amount": 8.5,
        "pickup_datetime": NOON,
        "pickup_longitude": 10.005,
        "pickup_latitude": 50.005,
        "dropoff_longitude": 10.025,
        "dropoff_latitude": 50.025,
        "passenger_count": 1,
        "date": MONDAY,
    }
    return {**defaults, **changes}


def trip_json(key: str | None = "a", **changes) -> str:
    fields = {
        name: value
        for name, value in make_trip(key, **changes).items()
        if name != "date"
    }
    return json.dumps(fields, default=str)


def make_trip_row(key: str | None = "a", **changes) -> tuple:
    return tuple(make_trip(key, **changes).values())


def make_null_trip_row(date: str = MONDAY) -> tuple:
    return (*(None for _ in TRIP_FIELDS), date)


def message(
    offset: int,
    value: str | bytes | None,
    key: str | None = "k",
    time: datetime = NOON,
    partition=0,
) -> dict:
    return {
        "key": None if key is None else key.encode(),
        "value": value.encode() if isinstance(value, str) else value,
        "topic": "taxi_fare_data",
        "partition_id": partition,
        "msg_offset": offset,
        "msg_time": time,
        "timestamp_type": 0,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def trips(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, list(rows), DATED_TRIP_SCHEMA)


def messages(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_dataframe(spark, list(rows), MESSAGE_SCHEMA)


def payloads(spark: SparkSession, *values: str | None, date: str = MONDAY) -> DataFrame:
    return make_dataframe(
        spark, [{"value": value, "date": date} for value in values], PAYLOAD_SCHEMA
    )


def requests(
    spark: SparkSession, *bodies: str | None, time: datetime = NOON, first_id: int = 0
) -> DataFrame:
    rows = [
        {"batch_id": batch_id, "body": body, "received_at": time}
        for batch_id, body in enumerate(bodies, first_id)
    ]
    return make_dataframe(spark, rows, REQUEST_SCHEMA)


def list_data_files(folder: Folder) -> set[Path]:
    """List data files recursively, excluding checkpoint and staging files."""
    root = Path(folder.path)
    files = root.rglob("part-*")
    return {
        file
        for file in files
        if not any(part.startswith(("_", ".")) for part in file.relative_to(root).parts)
    }


def delete_last_commit(output_dir: Folder) -> None:
    """Force a stream to replay its last micro-batch, simulating a crash just before the commit."""
    commits_dir = Path(output_dir.path) / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.strip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
