"""A word-level tokenization cache that avoids re-encoding repeated words.

Texts are split using a boundary lookup table. For each pair of adjacent bytes, it records whether
the encoder is guaranteed to start a new token before the pair or between its two bytes.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from staymetrics.llm.batches import pack_sequences, unpack_sequences

# Encode cache misses in batches, since per-call overhead can exceed the cost of encoding a word.
WORDS_PER_CALL = 256

# Memory overhead per cache entry, excluding the word's bytes and token IDs.
_ENTRY_BYTES = 120

# Leading bytes of UTF-8 whitespace characters.
_ASCII_SPACE = b" \t\n\v\f\r"
_OTHER_SPACE = b"\xc2\xe1\xe2\xe3"

_BEFORE, _BETWEEN = 1, 2


def no_split_boundaries() -> np.ndarray:
    """Return a boundary table that never splits a text, which is safe for any encoder."""
    return np.zeros((256, 256), np.uint8)


def word_split_boundaries() -> np.ndarray:
    """Return the standard byte-level boundaries: before words, between letters and punctuation."""
    boundaries = no_split_boundaries()
    boundaries[list(_ASCII_SPACE), 0x21:] = _BEFORE
    boundaries[:, list(_OTHER_SPACE)] = 0
    letters, punctuation = (
        list(chars.encode()) for chars in (string.ascii_letters, string.punctuation)
    )
    boundaries[np.ix_(letters, punctuation)] = _BETWEEN
    return boundaries


class WordCache:
    """Cache of the little-endian 32-bit token IDs that ``encode_words`` returns for each word.

    The cache is cleared once its estimated size exceeds ``capacity_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], Iterable[bytes]],
        boundaries: np.ndarray,
        capacity_bytes: int,
    ) -> None:
        self._encode_words = encode_words
        self._cuts = boundaries.ravel()
        self._capacity = capacity_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and per-text offsets. Texts must not be null."""
        data, text_offsets = unpack_sequences(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        split_rules = self._cuts.take((data[:-1].astype(np.uint16) << 8) | data[1:])
        split_rules[is_boundary[1:-1]] = 0
        is_boundary[:-2] |= split_rules == _BEFORE
        is_boundary[1:-1] |= split_rules == _BETWEEN
        split_offsets = np.flatnonzero(is_boundary)

        words = pack_sequences(data, split_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids, word_offsets = unpack_sequences(
            pa.array(encoded, pa.binary()).take(words.indices), "<u4"
        )
        return ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]

    def _ids_of(self, unique_words: list[bytes]) -> list[bytes]:
        if self._known_bytes > self._capacity:
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                batch, self._encode_words([unique_words[i].decode() for i in batch])
            ):
                encoded[i] = self._known[unique_words[i]] = ids
                self._known_bytes += _ENTRY_BYTES + len(unique_words[i]) + len(ids)
        return encoded
