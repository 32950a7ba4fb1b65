"""A quality classifier co-trained on few labels and many unlabelled documents (Blum and Mitchell, 1998).

One classifier uses only document content, and the other only page metadata. In each round, both score all
unlabelled documents, and the most confident predictions of each become pseudo-labels for the other.
Finally, both are calibrated on held-out labels, and a weighted sum of the two gives the final score.

The texts are read once. Each round scans the materialized features and collects only the top-ranked rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, struct, xxhash64

from farelake.llm import arrays
from farelake.llm.frames import doc_id, add_package_to_worker_path, text_or_empty
from farelake.llm.logistic import LogisticClassifier, sigmoid
from farelake.llm.quality_views import (
    content_matrix,
    content_view,
    page_matrix,
    page_view,
)
from farelake.operators.frames import create_local_dataframe
from farelake.workspace import ScratchSpace, materialize, scratch_space

# Per view: the function that builds its feature matrix, and a ridge penalty suited to the scale of its features.
_VIEWS: dict[str, tuple[Callable[[pa.Array], np.ndarray], float]] = {
    "content": (content_matrix, 0.03),
    "page": (page_matrix, 1.0),
}

# Every nth labelled example of each class is held out for calibration.
_CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Configuration for co-training.

    The classifiers are fitted on at most ``max_labels`` labelled documents, sampled by a hash of their id and
    ``seed``. ``exchanges`` is the maximum number of rounds. In each round, each view adds at most ``per_exchange``
    pseudo-labels, in the proportions of the labelled classes, with a predicted probability of at least ``confidence``.
    ``metadata`` lists the page metadata columns; missing columns are treated as null.
    """

    max_labels: int = 20_000
    exchanges: int = 3
    per_exchange: int = 1_000
    confidence: float = 0.9
    metadata: Sequence[str] = ("source", "lang")
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained model, with each view's classifier, calibration and number of ``pseudo_labels`` received."""

    classifiers: dict[str, LogisticClassifier]
    calibrations: dict[str, LogisticClassifier]
    combination: LogisticClassifier
    pseudo_labels: dict[str, int]

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, the combined ``score`` and per-view scores for each row of ``quality_features``.

        Scores are probabilities that the document is good. ``kept`` is true if ``score`` is at least ``threshold``.
        """

        @arrow_udf("score double, content_score double, page_score double")
        def predict_proba(content: pa.Array, page: pa.Array) -> pa.Array:
            log_odds = _log_odds(
                self.classifiers, pa.table({"content": content, "page": page})
            )
            calibrated = _calibrated_log_odds(self.calibrations, log_odds)
            view_scores = {
                f"{view}_score": sigmoid(column)
                for view, column in zip(_VIEWS, calibrated.T)
            }
            return arrays.struct_array(
                score=sigmoid(self.combination.log_odds(calibrated)), **view_scores
            )

        scored = features.select(
            "doc_id", predict_proba(*_VIEWS).alias("chances")
        ).select("doc_id", "chances.*")
        return scored.withColumn("kept", col("score") >= threshold)


def score_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on documents and their ``labels``, then score every document with ``QualityModel.score``.

    Labels have a ``doc_id`` and a ``quality`` of 1 for good or 0 for bad. Other values, nulls and labels without
    a matching document are ignored. Multiple labels for an id are resolved by majority vote, and a tie leaves it
    unlabelled. With no labels every score is 0.5; with a single class all scores are biased towards it.

    Null text counts as empty, and null metadata is a value of its own. Texts are read whole, so memory use scales
    with the longest one. Rows with a null id are scored but not trained on, and training examples are deduplicated
    by id. Each input row produces one output row, other columns are ignored, and an empty table stays empty.
    """
    features = materialize(quality_features(docs, config.metadata))
    return co_train(features, labels, config).score(features)


def quality_features(
    docs: DataFrame, metadata: Sequence[str] = CoTrainingConfig.metadata
) -> DataFrame:
    """Return ``doc_id`` and the two feature views, ``content`` and ``page``, for each row."""
    add_package_to_worker_path(docs.sparkSession)
    text = text_or_empty()
    metadata_cols = [
        col(name) if name in docs.columns else lit(None) for name in metadata
    ]
    return docs.select(
        doc_id(),
        content_view(text).alias("content"),
        page_view(text, metadata_cols).alias("page"),
    )


def co_train(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train a model on materialized ``quality_features``; see ``score_quality``."""
    with scratch_space(features.sparkSession) as scratch:
        resolved_labels = scratch.store(_majority_labels(labels))
        sampled_labels = resolved_labels.orderBy(
            xxhash64(lit(config.seed), "doc_id")
        ).limit(config.max_labels)
        training, held_out = _train_calibration_split(
            _collect_examples(features, sampled_labels)
        )
        examples = dict.fromkeys(_VIEWS, training)
        classifiers = _fit_classifiers(examples)

        positive_rate = pc.mean(training["label"]).as_py() or 0
        pseudo_labelled_ids: set[int] = set()
        for _ in range(config.exchanges if 0 < positive_rate < 1 else 0):
            predictions = _score_unlabelled(
                features, classifiers, resolved_labels, pseudo_labelled_ids, scratch
            )
            new_examples = {
                view: _collect_examples(
                    features,
                    _select_pseudo_labels(predictions, view, positive_rate, config),
                )
                for view in _VIEWS
            }
            if not any(map(len, new_examples.values())):
                break
            for teacher, student in zip(_VIEWS, reversed(_VIEWS)):
                examples[student] = pa.concat_tables(
                    [examples[student], new_examples[teacher]],
                    promote_options="default",
                )
                pseudo_labelled_ids.update(new_examples[teacher]["doc_id"].to_pylist())
            classifiers = _fit_classifiers(examples)

    log_odds = _log_odds(classifiers, held_out)
    y_true = np.asarray(held_out["label"])
    calibrations = {
        view: LogisticClassifier.calibration(column[:, None], y_true)
        for view, column in log_odds.items()
    }
    ensemble = LogisticClassifier.calibration(
        _calibrated_log_odds(calibrations, log_odds), y_true
    )
    pseudo_label_counts = {
        view: len(table) - len(training) for view, table in examples.items()
    }
    return QualityModel(classifiers, calibrations, ensemble, pseudo_label_counts)


def _majority_labels(labels: DataFrame) -> DataFrame:
    valid = (
        labels.select(doc_id(), col("quality").try_cast("double"))
        .dropna()
        .filter("quality IN (0, 1)")
    )
    votes = valid.groupBy("doc_id").agg(avg("quality").alias("share"))
    return votes.filter("share != 0.5").select(
        "doc_id", F.round("share").alias("label")
    )


def _collect_examples(features: DataFrame, labels: DataFrame) -> pa.Table:
    """Collect the feature views and ``label`` of a bounded set of ids to the driver, one row per id."""
    grouped = features.join(broadcast(labels), "doc_id").groupBy("doc_id", "label")
    examples = grouped.agg(F.min(struct(*_VIEWS)).alias("views")).select(
        "doc_id", "label", "views.*"
    )
    return examples.toArrow().sort_by("doc_id")


def _train_calibration_split(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split examples into stratified training and calibration sets. A class too small to split is used in both."""
    labels = np.asarray(labelled["label"])
    train_mask = np.ones(len(labels), bool)
    calibration_mask = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        held_out_indices = class_indices[_CALIBRATION_STEP - 1 :: _CALIBRATION_STEP]
        train_mask[held_out_indices] = False
        calibration_mask[
            held_out_indices if len(held_out_indices) else class_indices
        ] = True
    return labelled.filter(train_mask), labelled.filter(calibration_mask)


def _fit_classifiers(examples: dict[str, pa.Table]) -> dict[str, LogisticClassifier]:
    return {
        view: LogisticClassifier.fit(
            to_matrix(examples[view][view]),
            np.asarray(examples[view]["label"]),
            penalty,
        )
        for view, (to_matrix, penalty) in _VIEWS.items()
    }


def _log_odds(
    classifiers: dict[str, LogisticClassifier], features: pa.Table
) -> dict[str, np.ndarray]:
    return {
        view: classifiers[view].log_odds(to_matrix(features[view]))
        for view, (to_matrix, _) in _VIEWS.items()
    }


def _calibrated_log_odds(
    calibrations: dict[str, LogisticClassifier], log_odds: dict[str, np.ndarray]
) -> np.ndarray:
    return np.column_stack(
        [calibrations[view].log_odds(log_odds[view][:, None]) for view in _VIEWS]
    )


def _score_unlabelled(
    features: DataFrame,
    classifiers: dict[str, LogisticClassifier],
    labels: DataFrame,
    pseudo_labelled_ids: set[int],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each view's log odds for every id that has neither a label nor a pseudo-label."""

    @arrow_udf("content double, page double")
    def predict_log_odds(content: pa.Array, page: pa.Array) -> pa.Array:
        return arrays.struct_array(
            **_log_odds(classifiers, pa.table({"content": content, "page": page}))
        )

    excluded_ids = create_local_dataframe(
        features.sparkSession, [(id_,) for id_ in pseudo_labelled_ids], "doc_id long"
    )
    candidates = features.filter("doc_id IS NOT NULL").join(
        broadcast(excluded_ids), "doc_id", "left_anti"
    )
    scored = candidates.select("doc_id", predict_log_odds(*_VIEWS).alias("opinion"))
    mean_log_odds = scored.groupBy("doc_id").agg(
        *(avg(f"opinion.{view}").alias(view) for view in _VIEWS)
    )
    return scratch.store(mean_log_odds.join(labels, "doc_id", "left_anti"))


def _select_pseudo_labels(
    predictions: DataFrame, view: str, positive_rate: float, config: CoTrainingConfig
) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of a view's most confident predictions for each class."""
    min_margin = float(np.log(config.confidence / (1 - config.confidence)))
    pseudo_labels = []
    for label, class_rate, margin in (
        (1.0, positive_rate, col(view)),
        (0.0, 1 - positive_rate, -col(view)),
    ):
        ranked = predictions.filter(margin >= min_margin).orderBy(
            margin.desc(), xxhash64("doc_id")
        )
        quota = max(1, round(class_rate * config.per_exchange))
        pseudo_labels.append(
            ranked.limit(quota).select("doc_id", lit(label).alias("label"))
        )
    return reduce(DataFrame.union, pseudo_labels)
