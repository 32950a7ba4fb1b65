"""DataFrame helpers that control when and how often Spark evaluates something."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so that a ``select`` evaluates it once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever
    the filter uses it, which would parse the same JSON many times. Filters on the output of
    a generator stay above it, while filters on other columns are still pushed down to the scan.
    """
    return explode(array(expr))


def add_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a one-row generator to split the generated code.

    Whole-stage codegen fuses a chain of projections and joins into one Java method, and the JVM
    interprets a method that is too long to JIT-compile. Operators after the generator get their own method.
    """
    return rows.select(struct(*rows.columns).alias("_row")).select(
        inline(array("_row"))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def isin_integers(column: str, values: Iterable[int]) -> Column:
    """Like ``isin``, for thousands of integers: they are sent to the JVM as one SQL string, not one by one."""
    literals = ", ".join(f"{value:d}L" for value in sorted(values))
    return F.expr(f"`{column}` IN ({literals or 'NULL'})")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a local relation from a few rows, such as model parameters, without using Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    row_dicts = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )
