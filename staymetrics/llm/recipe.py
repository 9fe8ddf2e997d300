"""Settings shared by the corpus pipeline and its per-stage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from staymetrics.llm.corpus import in_fold
from staymetrics.llm.domains import DomainClassifier
from staymetrics.llm.mixing import Mixture
from staymetrics.llm.quality import QualityClassifier

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"

# The fold (one fifth of the labels) held out to evaluate the quality classifier.
QUALITY_FOLD = 0

# Languages and sources are weighted by their shares raised to this power, upweighting rare ones.
MIXTURE_EXPONENT = 0.7

# Fraction of tokens to keep. Leaves room to upweight rare groups without repeating documents.
MIXTURE_BUDGET = 0.65


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train the quality classifier on all labels outside the held-out fold."""
    return QualityClassifier.fit(docs, labels.filter(~in_fold(QUALITY_FOLD)))


def build_balanced_mixture(docs: DataFrame) -> Mixture:
    """Fit a mixture that rebalances sources and languages, sampling each document at most once.

    Documents with a ``lang`` form the training set; the rest have their language predicted from text.
    """
    language_classifier = DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "lang AS domain")
    )
    return Mixture.fit(
        docs,
        language_classifier,
        MIXTURE_EXPONENT,
        MIXTURE_EXPONENT,
        MIXTURE_BUDGET,
        1.0,
    )
