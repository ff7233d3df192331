"""Document quality classification using co-training.

Two logistic models, one for text content and one for page metadata, are fitted on labelled
documents. In each round, both score all unlabelled documents, and each model is retrained with the
other's high-confidence pseudo-labels. Each view is calibrated on a separate split of the labels,
and the calibrated views are combined into one probability.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (1998).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tailrace.llm.arrays import flatten_binary
from tailrace.llm.frames import is_held_out, scratch_space
from tailrace.llm.quality_views import FEATURE_TYPE, VIEWS, extract_features
from tailrace.storage.folders import materialize
from tailrace.storage.staging import Staging

_L2_PENALTY = 0.1
_NEWTON_STEPS = 25
_CALIBRATION_STRIDE = 4


class LogisticModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias


class QualityModel(NamedTuple):
    """Calibrated per-view models, the model that combines their log-odds, and each view's pseudo-label count."""

    views: Mapping[str, LogisticModel]
    combination: LogisticModel
    borrowed: Mapping[str, int]


class LabelledExamples(NamedTuple):
    features: np.ndarray
    good: np.ndarray


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = ("source", "lang"),
    num_rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    max_borrowed: int = 3_000,
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``content_score``, ``metadata_score``, ``score`` and ``keep`` for every row.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Scores are the probability that
    a document is good, and ``keep`` is true if ``score >= 0.5``. Held-out documents are excluded from
    training. The models are fitted on at most ``max_labelled`` labelled rows, plus at most
    ``max_borrowed`` pseudo-labelled rows per round and view, sampled from all rows that the other
    view predicts with at least ``confidence``.

    Null text is treated as empty, and null metadata as a separate category. Null labels and
    conflicting labels for the same id are ignored. Rows with a null or duplicate id are scored
    normally. If there are no labels, every score is 0.5.
    """
    with scratch_space(docs.sparkSession, "quality") as scratch:
        features_df = scratch.keep(extract_features(docs, metadata))
        train_df = features_df.filter(~is_held_out() & isnotnull("doc_id"))
        model = co_train(
            train_df,
            labels,
            scratch,
            num_rounds,
            confidence,
            max_labelled,
            max_borrowed,
        )
        scored_df = features_df.select(
            "doc_id",
            is_held_out().alias("held_out"),
            _predict_scores(model).alias("of"),
        )
        view_scores = [col(f"of.{view}").alias(f"{view}_score") for view in VIEWS]
        result_df = scored_df.select(
            "doc_id",
            "held_out",
            *view_scores,
            "of.score",
            (col("of.score") >= 0.5).alias("keep"),
        )
        return materialize(result_df, "quality-scores")


def co_train(
    features_df: DataFrame,
    labels: DataFrame,
    scratch: Staging,
    num_rounds: int,
    confidence: float,
    max_labelled: int,
    max_borrowed: int,
) -> QualityModel | None:
    """Co-train both views on featurized rows, or return None if no row is labelled. Features are never shuffled."""
    quality = col("quality").cast("boolean")
    valid_labels_df = labels.groupBy("doc_id").agg(
        when(F.min(quality) == F.max(quality), F.min(quality)).alias("good")
    )
    valid_labels_df = scratch.keep(valid_labels_df.dropna())
    labelled = _sample_candidates(
        valid_labels_df.join(features_df, "doc_id", "left_semi"),
        features_df,
        max_labelled,
        seed=0,
    )
    if not len(labelled):
        return None
    is_calibration = (
        np.arange(len(labelled)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    examples = {view: _build_examples(labelled, view) for view in VIEWS}
    train_sets = {
        view: [LabelledExamples(features[~is_calibration], targets[~is_calibration])]
        for view, (features, targets) in examples.items()
    }
    calibration_sets = {
        view: LabelledExamples(features[is_calibration], targets[is_calibration])
        for view, (features, targets) in examples.items()
    }
    model = _fit_views(train_sets, calibration_sets)
    for round_num in range(1, num_rounds + 1):
        scored_df = features_df.select("doc_id", _predict_scores(model).alias("of"))
        unlabelled_df = scratch.keep(scored_df).join(
            valid_labels_df, "doc_id", "left_anti"
        )
        for teacher_view, student_view in (VIEWS, VIEWS[::-1]):
            score = col(f"of.{teacher_view}")
            confident_df = unlabelled_df.filter(
                greatest(score, 1 - score) >= confidence
            ).withColumn("good", score > 0.5)
            if len(
                pseudo_labelled := _sample_candidates(
                    confident_df,
                    features_df.select("doc_id", student_view),
                    max_borrowed,
                    round_num,
                )
            ):
                train_sets[student_view].append(
                    _build_examples(pseudo_labelled, student_view)
                )
        model = _fit_views(train_sets, calibration_sets)
    return model


def _sample_candidates(
    candidates_df: DataFrame, features_df: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Return a deterministic sample of at most ``max_rows`` candidates, joined to their features."""
    sample_hash = xxhash64("doc_id", lit(seed))
    # Pre-filter by hash so that the total number of rows sent by all tasks stays close to max_rows.
    prefiltered_df = candidates_df.filter(
        sample_hash / 2.0**64 + 0.5 <= 1.1 * max_rows / max(candidates_df.count(), 1)
    )
    sampled_df = (
        prefiltered_df.select("doc_id", "good").orderBy(sample_hash).limit(max_rows)
    )
    return (
        features_df.join(broadcast(sampled_df), "doc_id")
        .orderBy(sample_hash)
        .limit(max_rows)
        .toArrow()
    )


def _unpack_features(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_binary(packed)[0]
        .view(FEATURE_TYPE)
        .reshape(len(packed), -1)
        .astype(np.float32)
    )


def _build_examples(table: pa.Table, view: str) -> LabelledExamples:
    return LabelledExamples(_unpack_features(table[view]), table["good"].to_numpy())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(np.float64(0.5) * log_odds)


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    prior: float = 0.0,
    ridge: float = _L2_PENALTY,
) -> LogisticModel:
    """Fit a logistic model by Newton's method, regularized towards ``prior``. Handles single-class and empty input."""
    design_matrix = np.hstack([features, np.ones((len(features), 1))], dtype=np.float32)
    prior_weights = np.append(np.full(features.shape[1], prior), 0).astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, (design_matrix @ weights) * np.where(targets, -1, 1)
        ).sum()
        return log_loss + ridge / 2 * np.sum((weights - prior_weights) ** 2)

    weights = prior_weights
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design_matrix @ weights).astype(np.float32)
        weighted_design = (
            design_matrix * np.sqrt(probabilities * (1 - probabilities))[:, None]
        )
        gradient = (probabilities - targets) @ design_matrix + ridge * (
            weights - prior_weights
        )
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + ridge * np.eye(len(weights)), gradient
        ).astype(np.float32)
        weights = min(
            (weights - step_size * step for step_size in (1, 0.5, 0.1, 0.01)), key=loss
        )
        if gradient @ step < 0.01:
            break
    return LogisticModel(weights[:-1], float(weights[-1]))


def _fit_views(
    train_sets: Mapping[str, list[LabelledExamples]],
    calibration_sets: Mapping[str, LabelledExamples],
) -> QualityModel:
    view_models = {}
    for view, (features, targets) in calibration_sets.items():
        uncalibrated = _fit_logistic(*map(np.concatenate, zip(*train_sets[view])))
        (slope,), intercept = _fit_logistic(
            uncalibrated.log_odds(features)[:, None], targets, prior=1, ridge=1
        )
        view_models[view] = LogisticModel(
            slope * uncalibrated.weights, float(slope * uncalibrated.bias + intercept)
        )
    view_log_odds = np.column_stack(
        [view_models[view].log_odds(calibration_sets[view].features) for view in VIEWS]
    )
    combiner = _fit_logistic(
        view_log_odds, calibration_sets[VIEWS[0]].good, prior=1 / len(VIEWS), ridge=1
    )
    return QualityModel(
        view_models,
        combiner,
        {
            view: sum(len(targets) for _, targets in train_sets[view][1:])
            for view in VIEWS
        },
    )


def _predict_scores(model: QualityModel | None) -> Column:
    """Return a struct column with each view's probability and the combined ``score``."""
    field_names = [*VIEWS, "score"]
    if model is None:
        return struct(*[lit(0.5).alias(name) for name in field_names])

    @arrow_udf(", ".join(f"{name} double" for name in field_names))
    def predict(content: pa.Array, metadata: pa.Array) -> pa.Array:
        view_log_odds = [
            model.views[view].log_odds(_unpack_features(packed))
            for view, packed in zip(VIEWS, (content, metadata))
        ]
        combined_log_odds = model.combination.log_odds(np.column_stack(view_log_odds))
        return pa.StructArray.from_arrays(
            [_sigmoid(log_odds) for log_odds in (*view_log_odds, combined_log_odds)],
            field_names,
        )

    return predict(*VIEWS)
