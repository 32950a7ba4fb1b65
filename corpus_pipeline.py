"""Five-stage pipeline that turns raw documents into the token IDs of a training mix.

Each stage consumes the output of the previous one. All stages but the last preserve the input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from farelake.llm.bpe import BpeCodec, with_token_ids
from farelake.llm.frames import unwrap_rows, wrap_rows
from farelake.llm.jaccard_join import drop_near_duplicates
from farelake.llm.line_dedup import remove_common_blocks
from farelake.llm.mixing import MixPlan, cyclic_source_weights
from farelake.llm.queries import BYTE_TOKENIZER, SOURCE_WEIGHTS, read_table
from farelake.llm.repetition import drop_repetitive
from farelake.llm.vocabulary import get_tokenizer_path
from farelake.operators.frames import add_codegen_barrier
from farelake.session import build_session
from farelake.workspace import create_workspace, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including all with null or empty text."""
    return drop_repetitive(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left with no words as a result.

    ``n_chars`` is recomputed where the text changes. Rows with a null ID or text pass through unchanged.
    """
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    deduped = remove_common_blocks(
        wrapped.withColumn("row", col("row").withField("text", lit("")))
    )
    is_changed = col("n_lines_removed") > 0
    text = col("text")
    columns = {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = when(is_changed, length(text)).otherwise(
            col("row.n_chars")
        )
    return unwrap_rows(
        add_codegen_barrier(deduped).filter(~is_changed | (text != "")), **columns
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of exact or near duplicates. Documents with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Drop documents with no words."""
    return MixPlan(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids`` and ``n_tokens``, and flag whether the encoding round-trips.

    Returns one row per input row. Null text is treated as empty.
    """
    return with_token_ids(
        docs, BpeCodec(spark, get_tokenizer_path(BYTE_TOKENIZER))
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written to the shared workspace as Parquet and read back, so losing an executor
    only reruns its tasks for one stage. Each output is deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = create_workspace(spark)
    for name, stage in STAGES:
        previous_outputs = [
            workspace / output_name for output_name in workspace.names()
        ]
        docs = write_table(stage(spark, docs, sf_dir), workspace / name)
        workspace.remove(previous_outputs)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--snapshot", required=True, help="a folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.snapshot).write.parquet(args.output)


if __name__ == "__main__":
    main()
