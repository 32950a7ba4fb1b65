"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from farelake.llm.co_training import (
    CoTrainingConfig,
    co_train,
    quality_features,
    score_quality,
)
from farelake.llm.logistic import LogisticClassifier, sigmoid
from farelake.llm.queries import read_table
from farelake.operators.frames import create_local_dataframe
from farelake.workspace import materialize
from tests.llm.corpora import (
    make_edge_case_texts,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((20_000, 2))
    model = LogisticClassifier.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), penalty=0.1
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_held_out_predictions_are_accurate_and_calibrated(spark, larger_sample_dir):
    docs_df, labels_df = (
        read_table(spark, larger_sample_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = scores_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()

    for quality, min_recall in ((1, 0.97), (0, 0.85)):
        assert (
            np.mean([row.kept == quality for row in rows if row.quality == quality])
            >= min_recall
        )
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.025
    assert np.mean([row.score for row in rows]) == pytest.approx(
        np.mean([row.quality for row in rows]), abs=0.04
    )


def test_content_view_learns_unlabeled_spam_from_pseudo_labels(spark):
    """Only one spam type is labeled. The page view pseudo-labels a second type from the same source."""
    rng = random.Random(0)
    vocabularies = {
        kind: generate_text(kind, num_words).split()
        for kind, num_words in (("good", 12), ("known", 6), ("new", 6))
    }
    doc_specs = (
        [("good", "news")] * 60
        + [("known", "farm")] * 60
        + [("good", "news"), ("new", "farm")] * 200
    )
    rows = [
        (n, " ".join(rng.choices(vocabularies[kind], k=40)), source)
        for n, (kind, source) in enumerate(doc_specs)
    ]
    rows = [
        (n, f"{text} {' '.join(rng.choices(vocabularies['good'], k=60))}", source)
        for n, text, source in rows
    ]
    features_df = materialize(
        quality_features(
            create_local_dataframe(
                spark, rows, "doc_id long, text string, source string"
            )
        )
    )
    labels_df = create_local_dataframe(
        spark, [(n, int(n < 60)) for n in range(120)], LABELS_SCHEMA
    )

    def compute_new_spam_recall(exchanges: int) -> float:
        model = co_train(
            features_df,
            labels_df,
            CoTrainingConfig(exchanges=exchanges, per_exchange=60, confidence=0.8),
        )
        assert all(
            bool(count) == bool(exchanges) for count in model.pseudo_labels.values()
        )
        scored_rows = model.score(features_df).collect()
        return np.mean(
            [
                row.content_score < 0.5
                for row in scored_rows
                if doc_specs[row.doc_id][0] == "new"
            ]
        )

    assert compute_new_spam_recall(0) < 0.3 and compute_new_spam_recall(2) > 0.9


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = with_conflicting_columns(
        make_texts_df(spark, make_edge_case_texts())
    ).withColumn("lang", lit(None).cast("string"))
    labels = [
        (-2, 1),
        (-2, 1),
        (-2, 0),
        (-1, 1),
        (-1, 0),
        (-5, 0),
        (-4, None),
        (-3, 7),
        (None, 1),
        (99, 0),
    ]
    rows = score_quality(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    ).collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_texts()
    )
    assert all(0 < probability < 1 for row in rows for probability in row[1:4])
    assert {row.kept for row in rows if row.doc_id == -2} == {True}
    assert len({row[1:] for row in rows if row.doc_id in (-5, -4)}) == 1


def test_handles_empty_labels_single_class_and_empty_corpus(spark):
    docs_df = make_texts_df(spark, [(n, generate_text(n, 20)) for n in range(8)])
    assert {
        row.score
        for row in score_quality(
            docs_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
        ).collect()
    } == {0.5}
    positive_labels_df = create_local_dataframe(spark, [(0, 1), (1, 1)], LABELS_SCHEMA)
    assert all(row.kept for row in score_quality(docs_df, positive_labels_df).collect())
    assert score_quality(docs_df.limit(0), positive_labels_df).collect() == []
