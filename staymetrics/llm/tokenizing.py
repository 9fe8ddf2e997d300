"""Tokenization with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from staymetrics.llm.word_memory import (
    WordCache,
    no_split_boundaries,
    word_split_boundaries,
)

# Size limit of each worker's cache of encoded words.
CACHE_BYTES = 192 << 20


def wordwise_tokenizer(definition: str) -> WordCache:
    """Build a caching encoder with the same token IDs as the JSON tokenizer ``definition``.

    Plain byte-level tokenizers encode individual words; all others encode whole texts. No special
    tokens are added, and special-token strings in the input are treated as ordinary text, so a
    document cannot inject a document boundary.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[bytes]:
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = 4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return [id_bytes[start:stop] for start, stop in pairwise(byte_offsets.tolist())]

    return WordCache(
        encode_words, _get_safe_split_boundaries(json.loads(definition)), CACHE_BYTES
    )


def _get_safe_split_boundaries(definition: dict) -> np.ndarray:
    """Return split boundaries that preserve the token IDs and never split an added token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        return no_split_boundaries()
    boundaries = word_split_boundaries()
    for token_bytes in (list(token["content"].encode()) for token in added_tokens):
        boundaries[:, token_bytes[0]] = 0
        boundaries[token_bytes[:-1], token_bytes[1:]] = 0
    return boundaries
