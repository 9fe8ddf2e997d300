"""Split documents into passages and extract surface-level text features from each.

The features are topic-independent and mostly language-independent, so a few hundred labels suffice.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymetrics.llm.batches import (
    Words,
    hash_words,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    mix64,
    unpack_sequences,
)
from staymetrics.llm.corpus import COMMON_WORDS

PASSAGE_WORDS = 64

# Byte classes: lowercase, uppercase, digits, periods and commas, other punctuation, emphasis,
# symbols, markup, and non-ASCII bytes. Control characters form one additional class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    b";:'\"()-",
    b"!?",
    b"#$%&*@^~`",
    b"|/\\_=+<>[]{}",
    bytes(range(0x80, 0x100)),
)

# Inclusive lower bound, in bytes, of each word-length bucket after the first.
_WORD_LENGTH_BOUNDARIES = (3, 5, 9, 17)

# Byte classes and length buckets, plus common words, repeated words, repeated trigrams and length.
NUM_FEATURES = len(_BYTE_KINDS) + 1 + len(_WORD_LENGTH_BOUNDARIES) + 1 + 4


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the offsets of each text's passages.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. A text with no words
    yields a single passage whose features are all 0.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.lengths // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_sequence_ids(words.offsets)
    positions = np.arange(len(text_ids)) - words.offsets[text_ids]
    passage_ids = (
        offsets[text_ids]
        + positions * passage_counts[text_ids] // words.lengths[text_ids]
    )

    def sum_by_passage(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(passage_ids, weights, offsets[-1])

    def count_repeats(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Count, per passage, the hashes that already occurred in the same group."""
        bits = np.uint64(int(offsets[-1]).bit_length())
        keys = mix64(hashes + group_ids.astype(np.uint64)) << bits | passage_ids.astype(
            np.uint64
        )
        keys.sort()
        repeats = keys[1:][keys[1:] >> bits == keys[:-1] >> bits]
        return np.bincount(
            (repeats - (repeats >> bits << bits)).astype(np.int64), None, offsets[-1]
        )

    hashes = hash_words(words.distinct)[words.codes]
    ngram_hashes = hashes
    for lag in (1, 2):
        ngram_hashes = mix64(ngram_hashes) + np.where(
            positions >= lag, np.roll(hashes, lag), 0
        )

    word_counts = sum_by_passage()
    sums = [
        sum_by_passage(feature[words.codes])
        for feature in _extract_word_features(words.distinct)
    ]
    sums += [count_repeats(hashes, passage_ids), count_repeats(ngram_hashes, text_ids)]
    sqrt_ratios = np.sqrt(np.column_stack(sums) / np.maximum(word_counts, 1)[:, None])
    log_length = np.log1p(word_counts) / np.log1p(PASSAGE_WORDS)
    return np.column_stack([sqrt_ratios, log_length]).astype(np.float32), offsets


def _extract_word_features(words: pa.Array) -> list[np.ndarray]:
    """Return each word's byte-class fractions, one-hot length bucket and common-word flag."""
    num_classes = len(_BYTE_KINDS) + 1
    byte_to_class = np.full(256, num_classes - 1)
    for class_id, byte_values in enumerate(_BYTE_KINDS):
        byte_to_class[list(byte_values)] = class_id
    data, offsets = unpack_sequences(words)
    lengths = np.diff(offsets)
    counts = np.bincount(
        byte_to_class[data] * len(words) + offsets_to_sequence_ids(offsets),
        None,
        num_classes * len(words),
    )
    length_buckets = np.digitize(lengths, _WORD_LENGTH_BOUNDARIES)
    return [
        *(counts.reshape(num_classes, len(words)) / lengths),
        *(
            length_buckets == bucket
            for bucket in range(len(_WORD_LENGTH_BOUNDARIES) + 1)
        ),
        pc.is_in(pc.ascii_lower(words), pa.array(COMMON_WORDS)).to_numpy(
            zero_copy_only=False
        ),
    ]
