"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with follow-the-regularised-leader (FTRL) using L1 and L2 penalties (McMahan et al., "Ad click
prediction: a view from the trenches", 2013). The scores are then calibrated by temperature scaling on a holdout set
(Guo et al., "On calibration of modern neural networks", 2017).
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, make_valid_utf8, pmod, row_number, xxhash64

from clickmart.llm.steps import (
    job_steps,
    skew_join,
    temp_column_name,
    with_struct_fields,
)
from clickmart.llm.tasks import (
    map_texts,
    distribute_library,
    make_text_udf,
    iter_text_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18

_STRETCH_CHARS = 1 << 20
_CALIBRATE_EVERY = 5
_OVERSAMPLE_MARGIN = 20
_TEMPERATURES = np.geomspace(0.05, 20, 241)
# The 32-bit golden-ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``sample_rows`` caps the number of labelled documents sampled, split equally across languages. Training runs until
    ``updates`` examples have been processed, for at least two epochs and at most ``max_epochs``.
    """

    sample_rows: int = 4000
    updates: int = 8000
    max_epochs: int = 40
    learning_rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.005
    l2: float = 0.01
    seed: int = 1


class SparseFeatures(NamedTuple):
    """A sparse vector holding the sorted hash ``buckets`` of a text's n-grams and one value per bucket."""

    buckets: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``rows`` maps each bucket to its row in ``weights``; all zero-weight buckets share row 0."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of the full text and its calibrated probability."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = tf_idf(count_ngrams(text), self.idf)
        probs = _softmax(
            vector.values
            @ self.weights.take(self.rows[vector.buckets], axis=0)
            / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


def fit_language_model(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a language classifier on the full ``text`` and the ``lang`` of the labelled documents.

    Document frequencies are computed over all documents. Weights are fitted on at most ``config.sample_rows`` distinct
    documents, sampled by text hash so that the model does not depend on row order or partitioning. Rows with a null
    language or no letters are ignored. If there is no training data, a warning is issued and the model always predicts
    ``und``.
    """
    valid_docs = labelled.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull() & _has_letter()
    )
    languages, labels, counts = _sample_training_data(valid_docs, config)
    if not languages:
        warnings.warn(
            "No labelled text to learn languages from; every prediction will be 'und'.",
            stacklevel=2,
        )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[_CALIBRATE_EVERY - 1 :: _CALIBRATE_EVERY]
        ] = True
    train, holdout = (
        [counts[i] for i in np.flatnonzero(mask)] for mask in (~is_holdout, is_holdout)
    )

    idf = compute_idf(valid_docs)
    weights = fit_ftrl(
        [tf_idf(ngrams, idf) for ngrams in train],
        labels[~is_holdout],
        len(languages),
        config,
    )
    logits = np.array(
        [tf_idf(ngrams, idf).values @ weights[ngrams.buckets] for ngrams in holdout]
    )

    is_nonzero = weights.any(axis=1)
    row_indices = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    pruned_weights = np.vstack([np.zeros(len(languages)), weights[is_nonzero]])
    return LanguageModel(
        languages,
        idf,
        row_indices,
        pruned_weights,
        fit_temperature(logits, labels[is_holdout]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, based only on each row's full ``text``. Requires no shuffle.

    Texts that are null, empty or have no letters get ``und`` and 0. Ties go to the language that sorts first.
    Duplicate rows get identical results. Existing output columns are overwritten; all others are preserved.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows classified as one of ``languages`` (default: any) that score at least ``min_score``.

    Texts that are null, empty or have no letters are always dropped. An untrained model drops only those.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    pred_col = temp_column_name()
    is_allowed = col(pred_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = col(pred_col)["score"] >= min_score
    return (
        docs.withColumn(pred_col, _predict_language(docs, model))
        .filter(is_allowed & is_confident)
        .drop(pred_col)
    )


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's smoothed inverse document frequency over the rows with a non-null ``text``.

    Counts are pre-aggregated per partition, so each task shuffles at most one count per bucket.
    """
    distribute_library(docs.sparkSession)
    texts = docs.select(make_valid_utf8("text").alias("text")).dropna()
    with job_steps(docs.sparkSession, "language"):
        totals = (
            texts.mapInArrow(_count_document_frequencies, "bucket long, texts long")
            .groupBy("bucket")
            .sum("texts")
            .toArrow()
        )
    doc_freqs = np.bincount(
        *(column.to_numpy() for column in totals.columns), minlength=1 << BUCKET_BITS
    )
    # Every text contains the padding space, so the highest document frequency equals the document count.
    return (np.log((1 + doc_freqs.max()) / (1 + doc_freqs)) + 1).astype(np.float32)


def count_ngrams(text: str) -> SparseFeatures:
    """Count hashed character n-grams of length 1 to ``MAX_NGRAM_LENGTH`` in the lowercased, space-padded text."""
    padded = f" {text.lower()} ".replace("\n", " ")
    if len(padded) <= _STRETCH_CHARS:
        return SparseFeatures(*np.unique(_hash_ngrams(padded), return_counts=True))
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(padded), _STRETCH_CHARS):
        chunk = padded[start : start + _STRETCH_CHARS + MAX_NGRAM_LENGTH - 1]
        counts += np.bincount(_hash_ngrams(chunk), minlength=len(counts))
    return SparseFeatures(np.flatnonzero(counts), counts[counts > 0])


def tf_idf(counts: SparseFeatures, idf: np.ndarray) -> SparseFeatures:
    """Compute an L2-normalized TF-IDF vector with log-scaled term frequencies."""
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.buckets]
    return SparseFeatures(counts.buckets, values / np.linalg.norm(values))


def fit_ftrl(
    vectors: Sequence[SparseFeatures],
    labels: np.ndarray,
    n_classes: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the softmax loss with FTRL-Proximal and return weights of shape (buckets, classes)."""
    z, grad_sq_sum = np.zeros((2, 1 << BUCKET_BITS, n_classes), np.float32)

    def compute_weights(z_values: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        denominator = (config.smoothing + grad_norm) / config.learning_rate + config.l2
        return (z_values.clip(-config.l1, config.l1) - z_values) / denominator

    rng = np.random.default_rng(config.seed)
    for _ in range(
        min(config.max_epochs, max(2, math.ceil(config.updates / max(len(vectors), 1))))
    ):
        for i in rng.permutation(len(vectors)):
            buckets, values = vectors[i]
            active_z = z.take(buckets, axis=0)
            active_sq_sum = grad_sq_sum.take(buckets, axis=0)
            grad_norm = np.sqrt(active_sq_sum)
            weights = compute_weights(active_z, grad_norm)
            error = _softmax(values @ weights)
            error[labels[i]] -= 1
            gradient = np.outer(values, error)
            active_sq_sum += gradient**2
            z[buckets] = (
                active_z
                + gradient
                - (np.sqrt(active_sq_sum) - grad_norm) / config.learning_rate * weights
            )
            grad_sq_sum[buckets] = active_sq_sum
    return compute_weights(z, np.sqrt(grad_sq_sum))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes the cross-entropy of ``logits``, or 1 if there are no examples.

    Label smoothing allows for one unobserved error. Without it, a model that classifies every example correctly would
    become overconfident on all texts.
    """
    if not len(labels):
        return 1.0
    label_smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - label_smoothing)
        + label_smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).mean()

    return float(min(_TEMPERATURES, key=loss))


def _sample_training_data(
    labelled: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], np.ndarray, list[SparseFeatures]]:
    """Take a sample stratified by language and return the languages, plus each text's label and n-gram counts."""
    hashed = labelled.select(
        "lang", xxhash64(lit(config.seed), "text").alias("draw"), "text"
    )
    with job_steps(labelled.sparkSession, "language") as steps:
        keys = steps.store(hashed.select("lang", "draw").distinct()).rows
        lang_counts = steps.store_counts(keys.groupBy("lang").count())
        # Downsample each language to well above its quota, then select round-robin across languages.
        quota = config.sample_rows / max(lang_counts.count, 1)
        downsampled = skew_join(keys, lang_counts, "lang").filter(
            pmod("draw", "count") < 2 * quota + _OVERSAMPLE_MARGIN
        )
        ranked = downsampled.withColumn(
            "turn", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        sampled_keys = steps.store(
            ranked.orderBy("turn", "lang")
            .limit(config.sample_rows)
            .select("lang", "draw")
        )
        sampled_docs = hashed.join(sampled_keys.lookup(), ["lang", "draw"]).distinct()
        texts = sampled_docs.withColumn("text", make_valid_utf8("text"))
        sample = sorted(
            steps.store(
                map_texts(texts, _serialize_ngram_counts, "counts binary")
            ).rows.toLocalIterator()
        )
    languages, labels = np.unique(
        np.array([row.lang for row in sample], object), return_inverse=True
    )
    return (
        tuple(languages),
        labels,
        [
            SparseFeatures(*np.frombuffer(row.counts, np.int32).reshape(2, -1))
            for row in sample
        ],
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for batch_slice in iter_text_slices(batch["text"]):
            for text in batch["text"][batch_slice].to_pylist():
                doc_freqs[count_ngrams(text).buckets] += 1
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _serialize_ngram_counts(texts: pa.Array) -> tuple[np.ndarray, list]:
    return np.arange(len(texts)), [
        [np.array(count_ngrams(text), np.int32).tobytes() for text in texts.to_pylist()]
    ]


def _hash_ngrams(chunk: str) -> np.ndarray:
    """Return the hash bucket of every n-gram that starts within the first ``_STRETCH_CHARS`` characters."""
    chars = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
    hashes = [chars * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + chars[offset:])
            * _HASH_MULTIPLIER
        )
    return np.concatenate(
        [ngram_hashes[:_STRETCH_CHARS] for ngram_hashes in hashes]
    ) >> (32 - BUCKET_BITS)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> Iterator[tuple[str, float]]:
        return map(model.predict, texts.to_pylist())

    return make_text_udf(docs.sparkSession, predict, "lang_pred string, score double")(
        make_valid_utf8("text")
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
