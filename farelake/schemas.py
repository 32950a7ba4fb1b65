"""Record schemas for each stage of the lake. All reads use an explicit schema rather than inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base``, followed by the given nullable fields."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# Trip fields as named by producers. The key is an opaque string and is not unique.
TRIP_SCHEMA = build_schema(
    key=StringType(),
    fare_amount=DoubleType(),
    pickup_datetime=TimestampType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    passenger_count=IntegerType(),
)
TRIP_FIELDS = TRIP_SCHEMA.fieldNames()

# Newer meters also report payment details.
TRIP_WITH_PAYMENT_SCHEMA = build_schema(
    TRIP_SCHEMA, tip_amount=DoubleType(), payment_type=StringType()
)

# A trip with its arrival date, formatted as yyyy-MM-dd.
DATED_TRIP_SCHEMA = build_schema(TRIP_SCHEMA, date=StringType())

# One request to the ingest endpoint. The body should be a JSON array of records.
REQUEST_SCHEMA = build_schema(
    batch_id=LongType(), body=StringType(), received_at=TimestampType()
)

MESSAGE_SCHEMA = build_schema(
    key=BinaryType(),
    value=BinaryType(),
    topic=StringType(),
    partition_id=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    timestamp_type=IntegerType(),
)

# Consumer progress: the next offset to read in a partition after a micro-batch.
SAVED_OFFSET_SCHEMA = build_schema(
    micro_batch=LongType(),
    partition_id=LongType(),
    next_offset=LongType(),
    batch_time=TimestampType(),
    is_committed=BooleanType(),
)

# One row of a raw layer: the unparsed payload and its arrival date.
PAYLOAD_SCHEMA = build_schema(value=StringType(), date=StringType())
