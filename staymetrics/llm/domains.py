"""A text classifier that predicts a probability for each domain."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from staymetrics.llm.batches import (
    Words,
    hash_words,
    offsets_to_sequence_ids,
    pack_sequences,
    make_text_udf,
    iter_text_slices,
    unpack_sequences,
)
from staymetrics.llm.corpus import sample_labelled_documents, sanitize_text
from staymetrics.sources.scratch import workspace

# Number of feature hashing buckets for word counts.
BUCKETS = 1_024

TRAINING_STEPS = 200
_STEP_SIZE, _MOMENTUM = 1.0, 0.9

# L2 regularization prevents overconfident posteriors on mixed-domain texts.
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on word frequencies, with ``weights[bucket, domain]``."""

    domains: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4_000,
        max_bytes: int = 64 << 20,
    ) -> DomainClassifier:
        """Train on ``labels``, which maps a subset of ``doc_id`` values to a ``domain``.

        Samples at most ``max_documents`` whole documents and ``max_bytes`` of text in total. Only
        sampled domains become classes. Null labels are ignored; with no labels there are no domains.
        """
        labels_df = labels.selectExpr("doc_id", "string(domain) AS label")
        features_col = make_text_udf(_extract_packed_features, "binary")("text").alias(
            "features"
        )
        with workspace(docs.sparkSession) as store:
            sample_df = sample_labelled_documents(
                docs, labels_df, max_documents, max_bytes, store
            )
            train_table = (
                sample_df.select("doc_id", "label", features_col)
                .toArrow()
                .sort_by("doc_id")
            )
        domains, label_indices = np.unique(
            train_table["label"].to_numpy(), return_inverse=True
        )
        features = unpack_sequences(train_table["features"].combine_chunks(), "f4")[
            0
        ].reshape(-1, BUCKETS)
        targets = np.eye(len(domains), dtype=np.float32)[label_indices]
        # Balance class weights so mixed-domain texts are not biased towards the majority class.
        sample_weights = targets @ (1 / targets.sum(axis=0)[:, None] / len(domains))
        weights, velocity = np.zeros((2, BUCKETS, len(domains)), np.float32)
        for _ in range(TRAINING_STEPS):
            gradient = features.T @ (
                sample_weights * (_softmax(features @ weights) - targets)
            )
            velocity = _MOMENTUM * velocity - _STEP_SIZE * (
                gradient + _WEIGHT_DECAY * weights
            )
            weights += velocity
        return cls(tuple(domains), weights)

    def describe(self) -> Column:
        """Return a struct of the word count (``n_tokens``) and domain ``posteriors`` of ``text``.

        A null or empty text has zero tokens and uniform posteriors.
        """
        return_type = "struct<n_tokens: bigint, posteriors: array<double>>"
        return make_text_udf(partial(_classify_texts, self.weights), return_type)(
            sanitize_text()
        )

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Compute domain posteriors within a task, one row per text. Texts must not be null."""
        feature_batches = (
            _extract_features(texts[chunk])[0] for chunk in iter_text_slices(texts)
        )
        return np.concatenate(
            [_softmax(features @ self.weights) for features in feature_batches]
        )


def _classify_texts(weights: np.ndarray, texts: pa.Array) -> pa.Array:
    features, token_counts = _extract_features(texts)
    offsets = np.arange(len(texts) + 1) * weights.shape[1]
    posteriors = pa.ListArray.from_arrays(offsets, _softmax(features @ weights).ravel())
    return pa.StructArray.from_arrays(
        [token_counts, posteriors], ["n_tokens", "posteriors"]
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's square-rooted hashed term frequencies (a unit vector) and word count."""
    words = Words.of(pc.ascii_lower(texts))
    buckets = (hash_words(words.distinct) % BUCKETS).astype(np.int64)[words.codes]
    counts = np.bincount(
        offsets_to_sequence_ids(words.offsets) * BUCKETS + buckets,
        None,
        len(texts) * BUCKETS,
    )
    frequencies = counts.reshape(-1, BUCKETS) / np.maximum(words.lengths, 1)[:, None]
    return np.sqrt(frequencies, out=frequencies), words.lengths


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, _ = _extract_features(texts)
    return pack_sequences(
        features.astype(np.float32).ravel(), np.arange(len(texts) + 1) * BUCKETS
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
