"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte 4-grams, counted over all labelled text. A document
is modelled as a mixture of these distributions. Expectation-maximisation estimates the proportions,
and backward elimination selects the subset of languages with the best penalised likelihood.

See Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents" (2014).
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnotnull

from tailrace.llm.arrays import flatten_binary, rebatch_by_text_size
from tailrace.llm.frames import sanitized_text
from tailrace.operators.scaling import collect_bounded

UNDETERMINED = "und"
# The model takes 1 MiB per language, regardless of corpus size.
MAX_LANGUAGES = 256
_FEATURE_BITS = 18
_NGRAM_SIZE = 4
_SLICE_BYTES = 2 * 1024 * 1024
_SMOOTHING = 0.02
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 2e-3
# Log-likelihood penalty per additional language, on top of the Bayesian information criterion.
_LANGUAGE_PENALTY = 4.0
# Weight of the uniform noise component. It penalises an unseen n-gram without zeroing the likelihood.
_NOISE = 0.02
_LETTER_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_MIXTURE_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "mixture": _MIXTURE_TYPE}
)


class LanguageModel(NamedTuple):
    """Languages by descending training text size, and probabilities by hashed n-gram (row) and language (column)."""

    languages: list[str]
    probabilities: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train an n-gram model on rows that have a ``lang`` and a ``text`` with a letter. Rows are not deduplicated."""
    labelled = docs.filter(isnotnull("lang")).select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    collect_bounded(labelled.select("lang").distinct(), MAX_LANGUAGES, "languages")
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, feature int, count long"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
    language_idx = pc.index_in(
        totals["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[totals["feature"].to_numpy(), language_idx] = totals["count"].to_numpy()
    language_totals = counts.sum(axis=0, dtype=np.float64)
    counts /= language_totals
    # Smooth towards the mean of all languages so that one foreign word cannot rule a language out.
    counts += _SMOOTHING * (
        counts.sum(axis=1, keepdims=True) / max(len(languages), 1) - counts
    )
    order = np.argsort(-language_totals, kind="stable")
    return LanguageModel(
        [languages[i] for i in order], np.ascontiguousarray(counts[:, order])
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for every row, based only on its full text.

    ``mixture`` lists the selected languages by descending share, and ``lang_pred`` is the first.
    ``score`` is its share multiplied by its posterior probability against the unselected languages.

    Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if the model
    has no languages. Text with no known n-grams gets the most common language and a score of 0.
    Ties also go to the more common language. Ids may be null or duplicated.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep the rows that fit the model and score at least ``min_score``, with all their columns.

    The score only ranks the trained languages against each other, so a text must also be more likely under
    its predicted mixture than under uniform noise, including unseen n-grams. ``und`` text is always dropped.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("boolean")
    def is_identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, probabilities = broadcast_model.value
        # Runs of digits, punctuation and spaces all map to one n-gram, which carries no language signal.
        blank_ngram = next(_hash_ngrams(pa.chunked_array([["a" + " " * _NGRAM_SIZE]])))[
            -1
        ]

        def passes_filter(ngrams: np.ndarray) -> bool:
            _, score, mixture = _verdict(ngrams, languages, probabilities)
            is_confident = score > 0 and score >= min_score
            return is_confident and _beats_uniform_baseline(
                ngrams[ngrams != blank_ngram], mixture, languages, probabilities
            )

        for texts in batches:
            sub_batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            yield pa.array(
                [
                    passes_filter(ngrams)
                    for batch in sub_batches
                    for ngrams in _hash_ngrams(batch["text"])
                ],
                pa.bool_(),
            )

    return docs.filter(is_identified(sanitized_text()))


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @arrow_udf(
        "struct<lang_pred: string, score: double, mixture: array<struct<lang: string, share: double>>>"
    )
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, probabilities = broadcast_model.value
        for texts in batches:
            sub_batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _SLICE_BYTES
            )
            doc_ngrams = (
                ngrams
                for batch in sub_batches
                for ngrams in _hash_ngrams(batch["text"])
            )
            yield pa.array(
                [_verdict(ngrams, languages, probabilities) for ngrams in doc_ngrams],
                _PREDICTION_TYPE,
            )

    return identify(sanitized_text())


def _hash_ngrams(texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield the hashed n-grams of each lowercased text, treating digits and punctuation as spaces.

    Text with no letters yields an empty array.
    """
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts), " " * (_NGRAM_SIZE - 2), ""
        )
    )
    ngrams = np.ndarray(
        len(data) - _NGRAM_SIZE + 1, "<u4", _LETTER_TABLE[data], strides=1
    )
    features = ngrams * np.uint32(2654435761) >> (32 - _FEATURE_BITS)
    for (start, end), has_letter in zip(
        pairwise(offsets), pc.match_substring_regex(texts, r"\pL").to_numpy()
    ):
        yield features[start : end - _NGRAM_SIZE + 1 if has_letter else start]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros(1 << _FEATURE_BITS, np.int64))
    for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
        for language, ngrams in zip(
            batch["lang"].to_pylist(), _hash_ngrams(batch["text"])
        ):
            np.add.at(totals[language], ngrams, 1)
    for language, counts in totals.items():
        features = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )


def _verdict(
    ngrams: np.ndarray, languages: list[str], probabilities: np.ndarray
) -> tuple:
    if not len(ngrams) or not languages:
        return UNDETERMINED, 0.0, []
    features, counts = np.unique(ngrams, return_counts=True)
    likelihoods = probabilities.take(features, axis=0)
    is_known = likelihoods[:, 0] > 0
    if not is_known.any():
        return languages[0], 0.0, [(languages[0], 1.0)]
    # Scale down the counts because each byte contributes to several overlapping n-grams.
    likelihoods = likelihoods.compress(is_known, axis=0).T.astype(np.float64, order="C")
    weights = counts[is_known] / _NGRAM_SIZE
    log_likelihoods = np.log(likelihoods) @ weights
    selected, shares = _select_languages(likelihoods, weights, log_likelihoods)
    logits = np.append(
        np.delete(log_likelihoods, selected), log_likelihoods[selected[0]]
    )
    score = shares[0] * np.exp(
        log_likelihoods[selected[0]] - np.logaddexp.reduce(logits)
    )
    return (
        languages[selected[0]],
        min(float(score), 1.0),
        [(languages[i], share) for i, share in zip(selected, shares)],
    )


def _beats_uniform_baseline(
    ngrams: np.ndarray,
    mixture: list[tuple],
    languages: list[str],
    probabilities: np.ndarray,
) -> bool:
    """Check whether the n-grams are more likely under the mixture than under a uniform distribution."""
    likelihoods = sum(
        share * probabilities[ngrams, languages.index(language)]
        for language, share in mixture
    )
    return bool(
        np.log((1 - _NOISE) * len(probabilities) * likelihoods + _NOISE).sum() > 0
    )


def _select_languages(
    likelihoods: np.ndarray, weights: np.ndarray, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language indices with the best penalised likelihood and their shares, largest share first."""
    penalty = _LANGUAGE_PENALTY + 0.5 * np.log1p(weights.sum())
    top_idx = log_likelihoods.argmax()
    best_score = log_likelihoods[top_idx]
    selected = np.array([top_idx])
    shares = np.ones(1)
    # A language can improve on the best single one only if the likelihood increases in its direction.
    gradients = likelihoods @ (weights / likelihoods[top_idx]) / weights.sum()
    improving = [
        i
        for i in np.argsort(-gradients, kind="stable")
        if i != top_idx and gradients[i] > 1
    ]
    candidates = np.array([top_idx, *improving])
    while len(candidates) > 1:
        proportions, mixture_loglik = _estimate_proportions(
            likelihoods[candidates], weights
        )
        order = np.argsort(-proportions, kind="stable")
        if mixture_loglik - penalty * (len(candidates) - 1) > best_score:
            best_score = mixture_loglik - penalty * (len(candidates) - 1)
            selected = candidates[order]
            shares = proportions[order]
        if mixture_loglik - penalty <= best_score:
            break
        candidates = candidates[order[:-1]]
    return selected, shares


def _estimate_proportions(
    likelihoods: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate mixture proportions by expectation-maximisation and return them with the log-likelihood."""
    proportions = np.full(len(likelihoods), 1 / len(likelihoods))
    frequencies = weights / weights.sum()
    for _ in range(_MAX_ITERATIONS):
        previous = proportions
        proportions = proportions * (
            likelihoods @ (frequencies / (proportions @ likelihoods))
        )
        if np.abs(proportions - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return proportions, np.log(proportions @ likelihoods) @ weights
