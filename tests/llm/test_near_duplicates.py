"""Tests for near-duplicate grouping against a brute-force comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from staymetrics.llm import near_duplicates
from staymetrics.llm.minhash import MinHash
from staymetrics.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import bag
from tests.llm.corpora import documents, edge_case_rows, generate_prose, split_words


def all_pairs_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            low, high = sorted([component_ids[left], component_ids[right]])
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return Counter(
        (n, len(shingles[n]), component_ids[n], component_ids[n] == n) for n in shingles
    )


def make_near_duplicate_corpus():
    """Build rows with edited copies, an overlap chain, a shared template and borderline pairs."""
    rng, texts = random.Random(2), []
    for seed, num_copies in enumerate([2, 3, 5, 20, 150]):
        for _ in range(num_copies):
            words = generate_prose(seed, 120).split()
            for _ in range(rng.randint(0, 5)):
                words[rng.randrange(len(words))] = str(rng.random())
            texts.append(" ".join(words))
    chain_words = [f"c{n}" for n in range(400)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_prose('template', 80)} {generate_prose(('own', n), 8 + n // 3)}"
        for n in range(70)
    ]
    for prefix, overlap in (("at", 75), ("below", 74)):
        texts += [
            " ".join(f"{prefix}{n}" for n in range(size + 4)) for size in (overlap, 100)
        ]
    texts += ["a b c", "A  b\nC", "a b c d", "É", "é", "x " * 50, "x " * 5, "x " * 4]
    texts += [generate_prose(("alone", n), 50) for n in range(20)]
    return list(zip(rng.sample(range(-500, 10**12), len(texts)), texts))


@pytest.mark.parametrize("block_documents, long_list", [(512, 3), (12, 8), (12, 10**6)])
def test_groups_match_brute_force_across_block_settings(
    spark, monkeypatch, block_documents, long_list
):
    block_shingles = block_documents * near_duplicates.DOCUMENT_SHINGLES
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(near_duplicates, "LONG_LIST", long_list)
    assert bag(
        find_near_duplicate_groups(documents(spark, make_near_duplicate_corpus()))
    ) == all_pairs_groups(make_near_duplicate_corpus())


def test_large_near_duplicate_group_leaves_no_tiles_for_full_join(spark, monkeypatch):
    original_remaining_tiles = near_duplicates._remaining_tiles
    tile_counts = []

    def record_tile_count(*args):
        tiles_df = original_remaining_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", record_tile_count)
    variants = [
        f"{generate_prose('common', 200)} {generate_prose(seed, 15)}"
        for seed in range(3)
    ]
    rows = [(n, f"{variants[n % 3]} {n}") for n in range(3_000)]
    assert bag(
        find_near_duplicate_groups(documents(spark, rows))[["component_id"]]
    ) == {(0,): 3_000}
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_rows(), (10, generate_prose("another", 50) + " more")]
    longest_by_id = dict(
        sorted((row for row in rows if row[0]), key=lambda row: len(row[1] or ""))
    )
    assert bag(find_near_duplicate_groups(documents(spark, rows))) == all_pairs_groups(
        longest_by_id.items()
    )


def test_deduplication_keeps_one_original_row_per_group(spark):
    text = generate_prose(1, 100)
    expected_rows = [(1, text), (4, None), (5, None), (None, text), (None, text)]
    duplicate_rows = [(1, text), (2, text.upper()), (3, f"{text} more")]
    # Each of these ids is represented by its longest text, so its other rows must be dropped.
    expected_rows += [(n, generate_prose(n, 150)) for n in range(10, 30)]
    duplicate_rows += [(n, text) for n in range(10, 30)]
    docs = documents(spark, [*duplicate_rows, *expected_rows])
    assert bag(drop_near_duplicates(docs)) == bag(documents(spark, expected_rows))


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_collision_threshold_is_derived_from_miss_probability():
    assert (
        MinHash(coordinates=2, percent=50, miss_probability=0.25).least_collisions == 1
    )
    assert MinHash(percent=100).least_collisions == MinHash().coordinates
    with pytest.raises(ValueError):
        MinHash(coordinates=4)
