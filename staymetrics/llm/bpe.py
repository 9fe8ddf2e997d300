"""Byte-level byte-pair encoding (BPE) with a backtracking encoder and a matching decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
running the merges on the pair's bytes reproduces the same two tokens. The encoder greedily takes
the longest match at each position and backtracks only when no candidate is compatible with the
previous token. Failed positions are never searched again, so the runtime is linear in text length.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.batches import (
    pack_sequences,
    cache_per_worker,
    split_text_batches,
    unpack_sequences,
)
from staymetrics.llm.corpus import select_texts
from staymetrics.llm.word_memory import (
    WordCache,
    no_split_boundaries,
    word_split_boundaries,
)

# Standard byte-level pre-tokenizer: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker LRU cache sizes, for token pairs and for pieces up to the given length.
PAIR_CACHE_SIZE = 1 << 18
PIECE_CACHE_SIZE = 1 << 16
MAX_CACHED_PIECE_LENGTH = 40

# Per-worker memory budget for the whole-word cache. Cache hits also skip pre-tokenization.
CACHE_BYTES = 64 << 20


def read_ranks(path: str) -> dict[str, int]:
    """Read token ranks from a ``.tiktoken`` file, keyed by token bytes decoded as Latin-1."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids`` (little-endian uint32) and ``n_tokens``.

    Each match of ``pattern`` is encoded independently, without special tokens. ``round_trip`` adds
    a ``decoded`` column with the decoded bytes. Null or empty text yields no tokens; null and
    duplicate document ids pass through, and other columns are ignored. No shuffle is needed. Letter
    matching depends on the Unicode version of the installed ``regex`` package.
    """
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    get_encoder = cache_per_worker(
        spark, partial(wordwise_encoder, pattern=pattern), ranks
    )
    get_decode_table = cache_per_worker(spark, _build_decode_table, ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            ids = pack_sequences(*get_encoder().encode(batch["text"]))
            decoded = (
                {"decoded": _decode_ids(ids, get_decode_table())} if round_trip else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id bigint, ids binary" + (", decoded binary" if round_trip else "")
    encoded = select_texts(docs).mapInArrow(encode, schema)
    return encoded.withColumn("n_tokens", F.expr("length(ids) div 4"))


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes. Null ``ids`` decode as empty; unknown ids raise."""
    get_decode_table = cache_per_worker(
        encoded.sparkSession, _build_decode_table, read_ranks(ranks_path)
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode_ids(batch["ids"], get_decode_table())
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded.selectExpr("bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids")
    return ids_df.mapInArrow(decode, "doc_id bigint, decoded binary")


def wordwise_encoder(
    ranks: Mapping[str, int], pattern: str = SPLIT_PATTERN
) -> WordCache:
    """Build an encoder for text arrays. Only the default pattern is known to split between words."""
    boundaries = (
        word_split_boundaries() if pattern == SPLIT_PATTERN else no_split_boundaries()
    )
    encoder = BacktrackingEncoder(ranks, pattern)
    return WordCache(lambda words: map(encoder.encode, words), boundaries, CACHE_BYTES)


class BacktrackingEncoder:
    """A backtracking BPE encoder. The ``ranks`` vocabulary must include every single-byte token."""

    def __init__(self, ranks: Mapping[str, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self._tokens = ahocorasick.Automaton()
        for token in ranks:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._merges_to)
        self._remembered_ids = lru_cache(PIECE_CACHE_SIZE)(self._ids)

    def encode(self, text: str) -> bytes:
        """Encode text as token ids, packed as little-endian unsigned 32-bit integers."""
        encode_cached = self._remembered_ids
        encode_uncached = self._ids
        return b"".join(
            (
                encode_cached(piece)
                if len(piece) <= MAX_CACHED_PIECE_LENGTH
                else encode_uncached(piece)
            )
            for piece in self._pattern.findall(text)
        )

    def _ids(self, piece: str) -> bytes:
        data = piece.encode().decode("latin-1")
        tokens = [data] if data in self._ranks else self._backtrack(data)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _backtrack(self, data: str) -> list[str]:
        # Matches are ordered by end offset, so the longest candidate at each position is last.
        candidates: list[list[str]] = [[] for _ in data]
        for end, token in self._tokens.iter(data):
            candidates[end + 1 - len(token)].append(token)
        tokens: list[str] = []
        pos = 0
        while pos < len(data):
            if not candidates[pos]:
                pos -= len(tokens.pop())
                continue
            token = candidates[pos].pop()
            if self._compatible(*tokens[-1:], token):
                tokens.append(token)
                pos += len(token)
        return tokens

    def _merges_to(self, *tokens: str) -> bool:
        """Return whether merging one or two tokens' bytes, lowest rank first, reproduces them."""
        get_rank = self._ranks.get
        parts = list("".join(tokens))
        ranks = [get_rank(left + right, inf) for left, right in pairwise(parts)]
        while (min_rank := min(ranks, default=inf)) < inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return tuple(parts) == tokens


def _build_decode_table(ranks: Mapping[str, int]) -> pa.Array:
    tokens_by_rank = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
    )


def _decode_ids(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    flat_ids, offsets = unpack_sequences(ids, "<u4")
    tokens = decode_table.take(flat_ids)
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, token_offsets = unpack_sequences(tokens)
    return pack_sequences(data, token_offsets[offsets])
