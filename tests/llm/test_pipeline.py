"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm.queries import BYTE_TOKENIZER
from farelake.llm.vocabulary import get_tokenizer_path
from farelake.operators.frames import create_local_dataframe
from tests.llm import corpora
from tests.llm.corpora import make_edge_case_texts, generate_text, make_texts_df

# Number of rows each stage returns for the edge-case texts.
EXPECTED_ROW_COUNTS = {
    "quality_rules": 6,
    "line_dedup": 11,
    "jaccard_join": 9,
    "source_mix": 7,
    "bpe_encoding": 11,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, name, stage):
    null_columns = {"lang": "string", "source": "string", "n_chars": "long"}
    docs_df = make_texts_df(spark, make_edge_case_texts()).withColumns(
        {c: lit(None).cast(dtype) for c, dtype in null_columns.items()}
    )
    docs_df = corpora.with_conflicting_columns(docs_df).withColumns(
        {c: lit("mine") for c in ("kept", "n_lines_removed")}
    )
    result_df = stage(spark, docs_df, "")
    assert all(
        corpora.count_udf_calls(result_df, udf) <= 1
        for udf in ("measure", "delete_lines", "bpe_round_trip")
    )

    rows = result_df.collect()
    assert len(rows) == EXPECTED_ROW_COUNTS[name] and (
        name == "bpe_encoding" or result_df.dtypes == docs_df.dtypes
    )
    corpora.assert_conflicting_columns_preserved(rows)
    assert stage(spark, docs_df.limit(0), "").collect() == []


def test_tokenized_output_reflects_all_stages(spark, tmp_path):
    clean_texts = [generate_text(n, 100) for n in range(8)]
    footer = generate_text("footer", 10)
    texts = [
        f"{generate_text(0, 90)}\n{footer}",
        f"{clean_texts[1]}\n{footer}",
        *clean_texts[2:],
    ]
    rejected_texts = [
        "too short",
        "again and " * 50,
        clean_texts[2],
        f"{clean_texts[3]} edited",
    ]
    rows = [
        (n, text, "en", "a" if n < 2 else "b", len(text))
        for n, text in enumerate(texts + rejected_texts)
    ]
    docs_df = create_local_dataframe(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    # Source a gets 5/7 of the 800-word budget, so its two documents are upsampled 3x. Two from source b fill the rest.
    doc_counts = Counter(row.doc_id for row in encoded_rows)
    assert (
        doc_counts[0] == doc_counts[1] == 3
        and doc_counts.total() == 8
        and max(doc_counts) < 8
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    for row in encoded_rows:
        text = clean_texts[row.doc_id] if row.doc_id else texts[0]
        assert (tokenizer.decode(row.token_ids), row.n_chars, row.round_trips) == (
            text,
            len(text),
            True,
        )
