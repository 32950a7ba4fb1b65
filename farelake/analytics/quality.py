"""Data quality reports: payload schema drift, silver column profiles and late-arriving trips."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    datediff,
    desc,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType, TimestampType

from farelake.functions.clock import utc_date
from farelake.functions.fares import has_pickup_time, is_finite
from farelake.functions.text import JSON_STRING
from farelake.schemas import TRIP_SCHEMA
from farelake.session import defaulting_to
from farelake.workspace import materialize

# Matches through the next unquoted NaN or Infinity, capturing the text before it.
_NEXT_NON_FINITE = rf'\G((?:[^"NI-]++|-(?!I)|{JSON_STRING})*+)(?:NaN|-?Infinity)'

# Maps Spark variant type name prefixes to JSON types. Any other type is a number.
_JSON_TYPES = {
    "STR": "string",
    "OBJ": "object",
    "ARR": "array",
    "BOO": "boolean",
    "VOI": "null",
}


def schema_drift(payloads: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Report each top-level field and JSON type in the payloads, with how often and when it was seen.

    If an object has duplicate keys, the last value is used.
    """
    with defaulting_to(
        payloads.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        daily_counts = materialize(_daily_field_counts(payloads))

    type_map = create_map(
        *(lit(text) for entry in _JSON_TYPES.items() for text in entry)
    )
    json_type = coalesce(
        try_element_at(type_map, coalesce("kind", lit("VOI"))), lit("number")
    )
    return daily_counts.groupBy("member", json_type.alias("json_type")).agg(
        col("member").isin(schema.fieldNames()).alias("in_schema"),
        F.sum("count").alias("payloads"),
        count_distinct("date").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def column_profile(records: DataFrame, schema: StructType = TRIP_SCHEMA) -> DataFrame:
    """Return row, null, non-finite and exact distinct counts, and the finite min and max, per ``date`` and field.

    Fields of the same type are unpivoted and counted by value together, so each column is read once and
    even a heavily skewed value is shuffled only once per task. Min and max are in whole epoch
    seconds for timestamps, and null for strings.
    """
    names_by_type = defaultdict(list)
    for field in schema:
        names_by_type[field.dataType].append(field.name)
    return reduce(
        DataFrame.union,
        (
            _profile(records, names, data_type)
            for data_type, names in names_by_type.items()
        ),
    )


def arrival_delays(trips: DataFrame) -> DataFrame:
    """Return the distribution of trips by days since pickup for each arrival ``date``."""
    counts = (
        trips.filter(has_pickup_time())
        .groupBy("date", utc_date("pickup_datetime").alias("pickup_day"))
        .count()
    )
    date_window = Window.partitionBy("date")
    total = F.sum("count").over(date_window)
    return counts.select(
        "date",
        datediff(col("date").cast("date"), "pickup_day").alias("delay_days"),
        col("count").alias("trips"),
        (col("count") / total).alias("share"),
        (F.sum("count").over(date_window.orderBy(desc("pickup_day"))) / total).alias(
            "cumulative_share"
        ),
    )


def _daily_field_counts(payloads: DataFrame) -> DataFrame:
    # The variant parser rejects unquoted NaN and Infinity. Only types matter here, so replace them with zero.
    sanitized = regexp_replace("value", _NEXT_NON_FINITE, "$1 0 ")
    parsed = coalesce(try_parse_json("value"), try_parse_json(sanitized))
    fields = payloads.sparkSession.tvf.variant_explode(col("parsed").outer())
    return (
        payloads.select("date", parsed.alias("parsed"))
        .lateralJoin(fields)
        .filter(isnotnull("key"))  # Array elements have a null key.
        .groupBy(
            "date",
            col("key").alias("member"),
            substring(schema_of_variant("value"), 1, 3).alias("kind"),
        )
        .count()
    )


def _profile(
    records: DataFrame, field_names: list[str], data_type: DataType
) -> DataFrame:
    projected = records.select(col("date").cast("date"), *field_names)
    value_counts = (
        projected.select("date", posexplode(array(*field_names)))
        .groupBy("date", "pos", "col")
        .count()
    )

    value, frequency = col("col"), col("count")
    numeric_value = _numeric_or_null(value, data_type).cast("double")
    finite_value = when(is_finite(numeric_value), numeric_value)
    profile = value_counts.groupBy("date", "pos").agg(
        lit(field_names)[col("pos")].alias("field"),
        F.sum(frequency).alias("row_count"),
        F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
        F.sum(when(~is_finite(numeric_value), frequency).otherwise(0)).alias(
            "non_finite_count"
        ),
        count(value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )
    return profile.withColumn("date", col("date").cast("string")).drop("pos")


def _numeric_or_null(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return unix_seconds(value)
    return value if isinstance(data_type, NumericType) else lit(None)
