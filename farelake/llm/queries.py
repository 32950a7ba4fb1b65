"""Queries that run each corpus operator on a snapshot directory of ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length, sha2, size

from farelake.llm.bpe import BpeCodec
from farelake.llm.co_training import score_quality
from farelake.llm.frames import text_or_empty
from farelake.llm.jaccard_join import find_near_duplicate_groups
from farelake.llm.line_dedup import remove_common_blocks
from farelake.llm.mixing import MixPlan, cyclic_source_weights
from farelake.llm.neighbours import nearest_neighbours
from farelake.llm.passage_dedup import remove_repeated_passages
from farelake.llm.repetition import with_repetition_metrics
from farelake.llm.surrogates import replace_personal_data
from farelake.llm.token_counts import max_prefix_length, with_prefix_counts
from farelake.llm.vocabulary import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = (5, 2, 1)

# Spark config key for the secret used to generate surrogates. The default is public and only suitable for trial runs.
SECRET_CONFIG_KEY = "spark.farelake.surrogates.secret"
TRIAL_SECRET = "trial run"


def read_table(spark: SparkSession, snapshot: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot.rstrip('/')}/{table_name}.parquet")


def surrogate_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replace personal data (PII) in each document with surrogate values."""
    return replace_personal_data(
        _read_document_texts(spark, snapshot),
        spark.conf.get(SECRET_CONFIG_KEY, TRIAL_SECRET),
    )


def quality_scores(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the probability that each document is high quality, using classifiers co-trained on the snapshot."""
    return score_quality(
        read_table(spark, snapshot, "documents"), read_table(spark, snapshot, "labels")
    )


def bpe_round_trip(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec(spark, get_tokenizer_path(BYTE_TOKENIZER))
    tokenized = _read_document_texts(spark, snapshot).withColumn(
        "coded", codec.round_trip(text_or_empty(), packed=True)
    )
    return tokenized.select(
        "doc_id",
        expr("octet_length(coded.ids) div 4").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_budgets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    texts = _read_document_texts(spark, snapshot).withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    return with_prefix_counts(texts, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(col("prefix_counts"), CONTEXT_TOKENS).alias(
            "chars_within_limit"
        ),
    )


def source_mix(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's word allocation in a source-weighted mix the same size as the corpus."""
    docs = read_table(spark, snapshot, "documents")
    return MixPlan(docs, cyclic_source_weights(docs, SOURCE_WEIGHTS)).allotments()


def deduplicated_lines(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove blocks of lines that also occur in an earlier document."""
    return remove_common_blocks(_read_document_texts(spark, snapshot))


def deduplicated_passages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document; return removal counts and a digest of the rest."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(_read_document_texts(spark, snapshot)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repetition_verdicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the filters."""
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics = with_repetition_metrics(_read_document_texts(spark, snapshot))
    return metrics.select(
        "doc_id", *base_columns, "kept", "covered_fraction", "longest_repeat"
    )


def near_copies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return find_near_duplicate_groups(_read_document_texts(spark, snapshot))


def nearest_vectors(spark: SparkSession, snapshot: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is a multiple of 100."""
    return nearest_neighbours(
        read_table(spark, snapshot, "embeddings"), col("vec_id") % 100 == 0
    )


def _read_document_texts(spark: SparkSession, snapshot: str) -> DataFrame:
    return read_table(spark, snapshot, "documents").select("doc_id", "text")
