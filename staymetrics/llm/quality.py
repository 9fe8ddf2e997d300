"""A multiple-instance quality classifier that learns passage attention from document labels."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.attention import GatedAttention
from staymetrics.llm.batches import pack_sequences, make_text_udf
from staymetrics.llm.corpus import sample_labelled_documents, sanitize_text
from staymetrics.llm.passages import NUM_FEATURES, extract_passage_features
from staymetrics.sources.scratch import workspace

# Below 0.5 because dropping a high-quality document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores whole documents using only their text. Null text is scored as an empty string."""

    model: GatedAttention

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 20_000,
        max_bytes: int = 128 << 20,
        seed: int = 0,
    ) -> QualityClassifier:
        """Train on ``labels``, which give each ``doc_id`` a ``quality`` of 1 (high) or 0 (low).

        Uses at most ``max_documents`` whole documents and ``max_bytes`` of text in total. Other label
        values are ignored, and conflicting labels resolve to 1. With no valid labels, every score
        is 0.5, so all documents pass the default threshold.
        """
        valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
            "doc_id", "int(quality) AS label"
        )
        features_udf = make_text_udf(_extract_packed_features, "binary")
        with workspace(docs.sparkSession) as store:
            sample = sample_labelled_documents(
                docs, valid_labels, max_documents, max_bytes, store
            )
            rows = sorted(
                sample.select(
                    "doc_id", "label", features_udf("text").alias("bag")
                ).collect()
            )
        bags = [
            np.frombuffer(row.bag, np.float32).reshape(-1, NUM_FEATURES) for row in rows
        ]
        return cls(
            GatedAttention.fit(
                bags, np.array([row.label for row in rows]), NUM_FEATURES, seed
            )
        )

    def score(self) -> Column:
        """Return the probability that the ``text`` column holds a high-quality document."""
        return make_text_udf(partial(_compute_scores, self.model), "double")(
            sanitize_text()
        )

    def attention(self) -> Column:
        """Return the attention weight of each passage of ``text``, in order. The weights sum to 1."""
        return make_text_udf(partial(_compute_attention, self.model), "array<double>")(
            sanitize_text()
        )

    def accepted(
        self, docs: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return rows scoring at least ``min_score``, unchanged. Rows are scored independently."""
        return docs.filter(self.score() >= F.lit(min_score))


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return pack_sequences(features.ravel(), offsets * NUM_FEATURES)


def _compute_scores(model: GatedAttention, texts: pa.Array) -> pa.Array:
    return pa.array(model.apply(*extract_passage_features(texts)).score)


def _compute_attention(model: GatedAttention, texts: pa.Array) -> pa.Array:
    features, offsets = extract_passage_features(texts)
    return pa.ListArray.from_arrays(offsets, model.apply(features, offsets).attention)
