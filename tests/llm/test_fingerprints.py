"""Tests for SpotSigs fingerprinting and matching against brute-force reference implementations."""

import string
from itertools import product

import pytest
from pyspark.sql import functions as F

from staymetrics.llm.corpus import COMMON_WORDS
from staymetrics.llm.fingerprints import SpotSigs, find_matches, likeness
from staymetrics.operators.frames import create_small_dataframe
from tests.llm.corpora import documents, edge_case_rows, generate_prose, split_words


def signatures(text, spots):
    words = [
        word.strip(string.punctuation) or word
        for word in split_words((text or "").lower())
    ]
    content_mask = [
        word not in COMMON_WORDS and word.strip(string.punctuation) for word in words
    ]

    def build_chain(index):
        following = [
            word
            for word, is_content in zip(words[index + 1 :], content_mask[index + 1 :])
            if is_content
        ]
        return tuple(following[spots.distance - 1 :: spots.distance][: spots.chain])

    candidates = {(word, build_chain(index)) for index, word in enumerate(words)}
    return {
        (word, chain) for word, chain in candidates if word in COMMON_WORDS and chain
    } or candidates


@pytest.mark.parametrize(
    "spots, threshold", [(SpotSigs(), 0.44), (SpotSigs(chain=2, distance=2), 0.8)]
)
def test_find_matches_agrees_with_brute_force(spark, spots, threshold):
    texts = [
        generate_prose(seed, num_words)
        for seed in range(3)
        for num_words in range(5, 200, 9)
    ]
    texts += ["no anchors here", "No anchors, here!", "the", "| |", "", None]
    rows = list(enumerate(texts))
    docs = documents(spark, [*rows, rows[0], (None, texts[0])])
    sigs_by_doc = {
        doc_id: sigs for doc_id, text in rows if (sigs := signatures(text, spots))
    }
    pairs = product([doc_id for doc_id in sigs_by_doc if doc_id % 2 == 0], sigs_by_doc)
    scored_pairs = [
        (
            a,
            b,
            len(sigs_by_doc[a] & sigs_by_doc[b]) / len(sigs_by_doc[a] | sigs_by_doc[b]),
        )
        for a, b in pairs
    ]
    sigs = find_matches(docs.filter("doc_id % 2 = 0"), docs, threshold, spots).collect()
    assert sorted(sigs) == [pair for pair in scored_pairs if pair[-1] >= threshold]


def test_fingerprint_ignores_navigation_boilerplate(spark):
    text = generate_prose(1, 100) + " last three words"
    docs = documents(
        spark, [(1, text), (2, f"Home | News | Login\n{text.upper()}\nContact")]
    )
    plain, with_boilerplate = docs.select(SpotSigs().fingerprint()).collect()
    assert plain == with_boilerplate


def test_fingerprint_is_empty_only_for_blank_text(spark):
    rows = (
        documents(spark, edge_case_rows())
        .select("text", SpotSigs().fingerprint())
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        bool(fingerprint) == bool(split_words(text)) for text, fingerprint in rows
    )
    assert all(fingerprint == dict(rows)[text] for text, fingerprint in rows)
    assert max(len(fingerprint) for _, fingerprint in rows) > 5_000


def test_jaccard_similarity_is_exact_unless_pruned_by_length(spark):
    pairs = [
        ([], []),
        ([], [1]),
        ([1, 2], [2, 3]),
        ([1, 2], [1, 2, 3, 4]),
        ([1], [1, 2, 3]),
    ]
    df = create_small_dataframe(spark, pairs, "left array<bigint>, right array<bigint>")
    actual = df.select(likeness(F.col("left"), F.col("right"), 0.5)).collect()
    assert [value for value, in actual] == [1, 0, 1 / 3, 0.5, 0]


def test_empty_input(spark):
    assert find_matches(documents(spark, []), documents(spark, [])).collect() == []
