"""Raw to silver: decode complete daily partitions and deduplicate the records within each day."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, isnull, lit
from pyspark.sql.types import StringType

from farelake.errors import MissingDay
from farelake.operators.distinct import deduplicate_per_day, exclude_existing
from farelake.operators.frames import run_concurrently
from farelake.operators.payloads import (
    REJECT_REASONS,
    REJECTION_COLUMN,
    STATUS_COLUMN,
    all_null,
    decode_or_reject,
    decode_with_status,
)
from farelake.operators.salvage import decode_or_salvage, salvage
from farelake.schemas import build_schema
from farelake.session import defaulting_to
from farelake.sources.folders import Folder
from farelake.sources.layers import Layer, ParquetLayer, collect_distinct_days
from farelake.sources.raw import read_payloads
from farelake.workspace import materialize, scratch_space

log = logging.getLogger(__name__)

# Adaptive query execution prunes empty stages from the plan, which also discards their observed metrics.
_KEEP_EMPTY_STAGES_CONF = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


def refine_day(
    raws: Layer | Sequence[Layer], silver: ParquetLayer, run_date: str
) -> dict[str, int]:
    """Run ``refine_days`` for ``run_date``. If no raw layer has rows for it, raise and leave silver unchanged."""
    raws = _as_layer_list(raws)
    metrics = refine_days(raws, silver, [run_date])
    if metrics["payloads"] == 0:
        raise MissingDay(
            f"no rows for {run_date} in {' or '.join(raw.folder.path for raw in raws)}"
        )
    return metrics


def refine_days(
    raws: Sequence[Layer], silver: ParquetLayer, days: Sequence[str]
) -> dict[str, int]:
    """Overwrite the given silver partitions with the deduplicated records from all raw layers.

    Days without payloads are left unchanged. No day is modified if any of them cannot be fully read, or has
    fields in silver that are not in the schema. Withdrawn trips are excluded, and salvaged trips are preserved.

    Decoding is lenient, so an upstream format change would silently produce nulls. To surface
    this, the counts of ``payloads``, ``flawed`` payloads and ``all_null`` records are observed
    during the write, logged and returned.
    """
    count_exprs = {
        "payloads": count("*"),
        "flawed": count_if(col(STATUS_COLUMN) != "ok"),
        "all_null": count_if(all_null(silver.schema)),
    }
    payloads = read_payloads(raws, days)
    if payloads.isEmpty():
        return dict.fromkeys(count_exprs, 0)
    silver.require_known_fields(days)

    observation = Observation()
    metric_exprs = (
        expr.alias(name)
        for name, expr in {**count_exprs, "days": collect_set("date")}.items()
    )
    records = (
        decode_for_silver(silver, payloads, days)
        .observe(observation, *metric_exprs)
        .drop(STATUS_COLUMN)
    )
    with defaulting_to(silver.spark, _KEEP_EMPTY_STAGES_CONF):
        unchanged_entries = silver.overwrite(deduplicate_per_day(records), days)
    metrics = observation.get
    # If a day has payloads but no rows were written, all of its trips have been withdrawn.
    silver.drop(
        {
            day: unchanged_entries[day]
            for day in metrics.pop("days")
            if day in unchanged_entries
        }
    )
    log.info("refined %d day(s) into %s: %s", len(days), silver.folder.path, metrics)
    return metrics


def decode_for_silver(
    silver: ParquetLayer, payloads: DataFrame, days: Sequence[str]
) -> DataFrame:
    """Decode payloads with a status column, salvaging those on days marked by ``reprocess_quarantine``."""
    salvaged_days = sorted(
        set(days).intersection(_salvaged_days_folder(silver).names())
    )
    if not salvaged_days:
        return decode_with_status(payloads, silver.schema)
    is_salvaged_day = col("date").isin(salvaged_days)
    decoded_df = decode_with_status(payloads.filter(~is_salvaged_day), silver.schema)
    return decoded_df.union(
        decode_or_salvage(payloads.filter(is_salvaged_day), silver.schema)
    )


def refine_strictly(
    raws: Layer | Sequence[Layer],
    silver: ParquetLayer,
    quarantine: ParquetLayer,
    days: Sequence[str],
) -> DataFrame:
    """Refine the given days, excluding malformed, mistyped and all-null payloads from silver.

    Rejected payloads are written unchanged to the quarantine (see ``open_quarantine``). The days are overwritten
    in both outputs, and previously salvaged days are salvaged again. Returns a daily reconciliation report,
    computed before salvaging, in which the reject counts by reason, ``repeat_rows`` and ``silver_rows`` sum to
    ``raw_rows``. Withdrawn trips are counted with the duplicates in ``repeat_rows``.
    """
    silver.require_known_fields(days)
    with scratch_space(silver.spark) as scratch:
        decoded_df = scratch.store(
            decode_or_reject(read_payloads(_as_layer_list(raws), days), silver.schema)
        )
        is_accepted = isnull(REJECTION_COLUMN)
        run_concurrently(
            silver.spark,
            lambda: silver.replace(
                deduplicate_per_day(
                    decoded_df.filter(is_accepted).drop(REJECTION_COLUMN)
                ),
                days,
            ),
            lambda: quarantine.replace(
                decoded_df.filter(~is_accepted).select(f"{REJECTION_COLUMN}.*", "date"),
                days,
            ),
        )
        report = materialize(
            _reconcile_row_counts(decoded_df, silver.read(days), quarantine.read(days))
        )
    if salvaged_days := sorted(
        set(days).intersection(_salvaged_days_folder(silver).names())
    ):
        reprocess_quarantine(quarantine, silver, salvaged_days)
    return report


def reprocess_quarantine(
    quarantine: ParquetLayer, silver: ParquetLayer, days: Sequence[str]
) -> DataFrame:
    """Insert salvageable records from the quarantine into silver, and return the inserted rows.

    Records that already exist in their partition are skipped. The quarantine is left unchanged as a log
    of producer errors. The affected days are marked in silver so that a rebuild salvages them again.
    """
    silver.recover()
    with scratch_space(silver.spark) as scratch:
        salvaged_df = scratch.store(
            deduplicate_per_day(
                salvage(quarantine.read(days).drop("reason"), silver.schema)
            )
        )
        affected_days = collect_distinct_days(salvaged_df)
        for day in affected_days:
            (_salvaged_days_folder(silver) / day).touch()
        return silver.read_entries(
            silver.insert(
                exclude_existing(
                    salvaged_df, silver.read(affected_days), salvaged_df.columns
                ),
                affected_days,
            )
        )


def open_quarantine(folder: Folder) -> ParquetLayer:
    """Return the quarantine layer for ``refine_strictly``: each payload's raw ``value`` and rejection ``reason``."""
    return ParquetLayer(folder, build_schema(value=StringType(), reason=StringType()))


def _as_layer_list(raws: Layer | Sequence[Layer]) -> Sequence[Layer]:
    return [raws] if isinstance(raws, Layer) else raws


def _salvaged_days_folder(silver: ParquetLayer) -> Folder:
    return silver.folder / "_salvaged"


def _reconcile_row_counts(
    payloads: DataFrame, silver_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    raw_counts_df = payloads.groupBy("date").agg(count("*").alias("raw_rows"))
    outcomes_df = rejected_df.select("date", "reason").union(
        silver_df.select("date", lit("silver"))
    )
    count_exprs = [
        count_if(col("reason") == name).alias(f"{name}_rows")
        for name in (*REJECT_REASONS, "silver")
    ]
    stored_counts_df = outcomes_df.groupBy("date").agg(
        count("*").alias("stored_rows"), *count_exprs
    )
    return (
        raw_counts_df.join(stored_counts_df, "date", "left")
        .fillna(0)
        .select(
            "date",
            "raw_rows",
            *(f"{name}_rows" for name in REJECT_REASONS),
            (col("raw_rows") - col("stored_rows")).alias("repeat_rows"),
            "silver_rows",
        )
    )
