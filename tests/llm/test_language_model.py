"""Tests for the HMM against path enumeration, and for corpus scores against unigram counts."""

from collections import Counter
from itertools import pairwise, product
from math import isfinite, log10, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from staymetrics.llm.batches import lengths_to_offsets
from staymetrics.llm.language_model import score_documents
from staymetrics.llm.markov import HiddenMarkov
from tests.llm.corpora import (
    LANGUAGES,
    documents,
    edge_case_rows,
    generate_prose,
    split_words,
)

SEQUENCES = [[2], [0, 1, 3, 3, 2], [3, 1], [1, 1, 0, 2, 2]]


@pytest.fixture(scope="module")
def model():
    return HiddenMarkov.from_counts(
        np.random.default_rng(0).random((8, 3)) * 9, np.full(4, 0.25)
    )


def enumerate_state_paths(model, sequence):
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        emission_prob = prod(
            model.emissions[emission] for emission in zip(sequence, path)
        )
        yield path, model.initial[path[0]] * transition_prob * emission_prob


def flatten_sequences(sequences):
    return np.concatenate(sequences), lengths_to_offsets(
        [len(sequence) for sequence in sequences]
    )


def test_likelihoods_match_sum_over_all_paths(model):
    expected = [
        log10(sum(prob for _, prob in enumerate_state_paths(model, s)))
        for s in SEQUENCES
    ]
    assert model.log10_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_expected_counts_match_weighted_average_over_all_paths(model):
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(model, sequence))
        for path, prob in enumerate_state_paths(model, sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, path + path), prob / likelihood)
    assert model.expected_counts(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_unigram_baseline_is_exact_and_hmm_outperforms_it_on_held_out_texts(spark):
    texts = [
        generate_prose(n, 150, language) for n in range(60) for language in LANGUAGES
    ]
    rows = [*enumerate(texts, 100), *edge_case_rows()]
    held_out = F.col("doc_id") % 5 == 1
    scored_rows = score_documents(
        documents(spark, rows), held_out, symbol_words=300
    ).collect()

    tokenized_docs = [
        (n, n is not None and n > 0 and n % 5 == 1, [*split_words(t), None])
        for n, t in rows
    ]
    counts = Counter(
        token
        for _, is_held_out, tokens in tokenized_docs
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            (
                doc_id,
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            pytest.approx(
                sum(log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
            ),
        )
        for doc_id, is_held_out, tokens in tokenized_docs
    ]
    actual = [(row[:5], row.base_score) for row in scored_rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(isfinite(row.score) and row.score < 0 for row in scored_rows)
    held_out_rows = [row for row in scored_rows if row.held_out and row.doc_id >= 100]
    assert all(
        row.score > row.base_score + 0.05 * row.n_tokens for row in held_out_rows
    )


def test_probabilities_sum_to_one_over_known_and_unknown_words(spark):
    eval_texts = [
        " ".join(words) for n in range(6) for words in product("abc?", repeat=n)
    ]
    rows = [*enumerate(["a a b", "c", *[""] * 30], -100), *enumerate(eval_texts)]
    scores = score_documents(
        documents(spark, rows), F.col("doc_id") >= 0, 1, 1, iterations=1
    )
    assert (
        0.999 < sum(10**row.score for row in scores.filter("held_out").collect()) <= 1
    )


def test_empty_training_set_and_empty_input(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), F.lit(True), iterations=1
    ).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and isfinite(row.score)
    assert (
        score_documents(documents(spark, []), F.lit(False), iterations=1).collect()
        == []
    )
