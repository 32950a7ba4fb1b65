"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from farelake.operators.frames import create_local_dataframe

TextRecord = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "id",
    "doc",
    "version",
    "digest",
    "first",
    "table",
    "count",
    "_salt",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate seeded random words that rarely repeat, some with non-ASCII characters."""
    rng = random.Random(str(seed))
    syllables = "ba ke li mo nu ra se ti vo wu dé gö st an er in".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_edge_case_texts() -> list[TextRecord]:
    """Return records with nulls, empty and very long texts, a duplicate row, and different texts sharing an ID."""
    base_text = generate_text("usual", 80)
    other_text = generate_text("other", 70)
    long_text = "\n".join(
        generate_text(f"long {line_number}", 60) for line_number in range(700)
    )
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\v\f"),
        (-2, base_text),
        (-2, base_text),
        (-1, other_text),
        (-1, f"{generate_text('twin', 60)}\n{base_text}"),
        (None, other_text),
        (None, None),
        (2**40, f"{long_text}\n{other_text}\n\x00 \u00a0 😀"),
        (2**40 + 1, "x" * 70_000),
    ]


def make_texts_df(spark: SparkSession, texts: Iterable[TextRecord]) -> DataFrame:
    return create_local_dataframe(spark, list(texts), "doc_id long, text string")


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    unorderable_col = create_map(lit(1), lit(2)).alias("tags")
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS), unorderable_col
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def count_udf_calls(df: DataFrame, udf_name: str) -> int:
    """Count the calls to a Python UDF in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(
        line.count(f"{udf_name}(")
        for line in plan.splitlines()
        if "ArrowEvalPython" in line
    )
