"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymetrics.llm import queries, recipe
from staymetrics.llm.attention import GatedAttention
from staymetrics.llm.corpus import in_fold, read_table
from staymetrics.llm.passages import PASSAGE_WORDS
from staymetrics.llm.quality import QualityClassifier
from staymetrics.operators.frames import create_small_dataframe
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows, generate_prose


def make_corrupted_prose(seed, corrupt_index, num_passages=8):
    """Generate prose and corrupt the passage at `corrupt_index`, if there is one."""
    passages = [generate_prose((seed, i), PASSAGE_WORDS) for i in range(num_passages)]
    if corrupt_index in range(num_passages):
        passages[corrupt_index] = passages[corrupt_index].replace(" ", "### ")
    return " ".join(passages)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (n, make_corrupted_prose(n, None if n % 2 else rng.randrange(8)))
        for n in range(100, 220)
    ]
    label_rows = [
        *((n, n % 2) for n, _ in rows),
        (1, None),
        (None, 1),
        (7, 1),
        (7, 0),
        (8, 5),
        (999, 0),
    ]
    return QualityClassifier.fit(
        documents(spark, rows + edge_case_rows()), labels(spark, label_rows)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    untrained_model = GatedAttention.fit([], np.zeros(0), features=3)
    model = GatedAttention(
        *(rng.normal(0, 0.5, weights.shape) for weights in untrained_model)
    )
    instances = rng.normal(size=(7, 3))
    offsets = np.array([0, 1, 4, 7])
    targets = np.array([1, 0, 1])

    def compute_loss(perturbed_model):
        score = perturbed_model.apply(instances, offsets).score
        return -np.log(np.where(targets, score, 1 - score)).mean()

    for name, gradient in (
        model.gradients(instances, offsets, targets)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        model_plus, model_minus = (
            model._replace(**{name: getattr(model, name) + step})
            for step in (delta, -delta)
        )
        assert (
            compute_loss(model_plus) - compute_loss(model_minus)
        ) / 2 == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_attention_locates_corrupted_passage_from_document_labels(spark, classifier):
    docs = documents(
        spark,
        [
            (corrupt_index, make_corrupted_prose("new", corrupt_index, 20))
            for corrupt_index in (0, 7, 19, 20)
        ],
    )
    rows = sorted(
        docs.select("doc_id", classifier.score(), classifier.attention()).collect()
    )
    for corrupt_index, score, weights in rows[:-1]:
        assert (
            score < 0.3
            and np.argmax(weights) == corrupt_index
            and sum(weights) == pytest.approx(1)
        )
    assert rows[-1][1] > 0.9


def test_scores_edge_case_rows_and_preserves_accepted_rows(spark, classifier):
    docs = documents(spark, [*edge_case_rows(), (20, make_corrupted_prose(0, 0))])
    scored_rows = docs.select("text", classifier.score()).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == 16 and all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == pytest.approx(scores[""])
    expected = {row: count for row, count in bag(docs).items() if scores[row[1]] >= 0.3}
    assert bag(classifier.accepted(docs)) == expected and 20 not in {
        row[0] for row in expected
    }


def test_accepts_all_documents_without_labels_or_sufficient_byte_budget(spark):
    docs = documents(spark, [(1, "some text")])
    untrained_classifier = QualityClassifier.fit(
        docs, labels(spark, [(1, 0)]), max_bytes=5
    )
    assert docs.select(untrained_classifier.score()).collect() == [(0.5,)]
    empty_df = documents(spark, [])
    assert (
        QualityClassifier.fit(empty_df, labels(spark, [])).accepted(empty_df).collect()
        == []
    )


def test_held_out_labels_are_excluded_from_training(spark):
    docs = documents(spark, [(n, generate_prose(n, 20)) for n in range(30)])
    held_out_labels_df = docs.filter(in_fold(recipe.QUALITY_FOLD)).selectExpr(
        "doc_id", "0 AS quality"
    )
    assert bag(
        docs.select(recipe.quality_classifier(docs, held_out_labels_df).score())
    ) == {(0.5,): 30}


def test_accuracy_on_held_out_labels(spark, folder_of):
    data_dir = folder_of("sf0.01")
    scored_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    recall_df = labelled_df.groupBy("quality").agg(
        F.expr("avg(int(predicted = quality))")
    )
    assert [recall >= 0.9 for _, recall in recall_df.collect()] == [True, True]
