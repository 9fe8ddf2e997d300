"""Shingling, MinHash signatures and per-tile pairwise comparison for near-duplicate detection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymetrics.llm.batches import (
    Words,
    hash_words,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    pack_sequences,
    chunk_by_size,
    mix64,
    split_text_batches,
    unpack_sequences,
)
from staymetrics.llm.collisions import collision_threshold

# A key packs a signature value with its coordinate index in the lowest byte.
_COORDINATE_MASK = 0xFF

# Number of shingles hashed per batch, sized to fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15

# Number of posting lists processed between rounds of candidate pruning.
_STRIDE = 16


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detector with a configurable similarity threshold and false negative rate.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent``. The false negative rate is at most ``miss_probability`` for
    pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not 0 < self.coordinates <= _COORDINATE_MASK:
            raise ValueError(
                f"percent must be 1 to 100 and coordinates 1 to {_COORDINATE_MASK}"
            )
        if self.least_collisions == 0:
            raise ValueError(
                "too few coordinates for so low a similarity or miss probability"
            )

    @cached_property
    def least_collisions(self) -> int:
        """Minimum number of matching signature coordinates, derived from the binomial distribution."""
        return collision_threshold(
            self.coordinates, self.percent / 100, self.miss_probability
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return shingle sets as packed, sorted 64-bit hashes. Too-short texts form one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = hash_words(words.distinct)[words.codes]
        text_ids = offsets_to_sequence_ids(words.offsets)
        remaining = words.offsets[1:][text_ids] - np.arange(len(text_ids))
        ngram_hashes = hashes
        for shift in range(1, self.shingle_words):
            ngram_hashes = mix64(ngram_hashes) + np.where(
                remaining > shift, np.roll(hashes, -shift), 0
            )
        is_complete = (
            remaining >= np.minimum(words.lengths, self.shingle_words)[text_ids]
        )
        shingles = mix64(ngram_hashes[is_complete])
        offsets = lengths_to_offsets(is_complete)[words.offsets]
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return pack_sequences(
            shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]
        )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``doc_id``, ``n_shingles``, the shingle set's 128-bit ``digest`` and its ``keys``."""
        for batch in split_text_batches(batches):
            shingle_sets = self.shingles(batch["text"])
            shingles, offsets = unpack_sequences(shingle_sets, "u8")
            keys = self._keys(shingles, offsets)
            key_offsets = np.arange(len(keys) + 1) * self.coordinates
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        sha256(packed).digest()[:16]
                        for packed in shingle_sets.to_pylist()
                    ],
                    "keys": pa.ListArray.from_arrays(key_offsets, keys.ravel()),
                }
            )

    def _keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        factors = rng.integers(
            2**64, size=self.coordinates, dtype=np.uint64
        ) | np.uint64(1)
        min_hashes = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        nonempty = np.flatnonzero(np.diff(offsets))
        for text_ids in (
            nonempty[chunk]
            for chunk in chunk_by_size(np.diff(offsets)[nonempty], _HASH_BATCH_SIZE)
        ):
            batch = shingles[offsets[text_ids[0]] : offsets[text_ids[-1] + 1]]
            starts = offsets[text_ids] - offsets[text_ids[0]]
            min_hashes[:, text_ids] = [
                np.minimum.reduceat(batch * factor, starts) for factor in factors
            ]
        return min_hashes.T.view(np.int64) << _COORDINATE_MASK.bit_length() | np.arange(
            self.coordinates
        )

    def colliding(self, tile: pa.Table) -> pa.Table:
        """Return the tile's rows in pairs that meet the collision threshold, with their ``partners``.

        Each row's ``keys`` are sorted by ascending posting list length, and collisions are counted
        in that order. Long lists are probed for candidates rather than scanned. A candidate is
        pruned once the remaining lists cannot bring it to the threshold, or if it appears in any of
        the first ``passed`` lists, since the pair was already evaluated there.
        """
        key_lists = tile["keys"].combine_chunks()
        min_collisions = self.least_collisions
        keys = key_lists.values.to_numpy()
        offsets = key_lists.offsets.to_numpy()
        lengths = np.diff(offsets)
        n_processed = tile["passed"].to_numpy()
        keys_by_coordinate = np.full((len(tile), _COORDINATE_MASK + 1), -1)
        keys_by_coordinate[
            offsets_to_sequence_ids(offsets), keys & _COORDINATE_MASK
        ] = keys
        keys_by_frequency = np.full((len(tile), self.coordinates), -2)
        keys_by_frequency[np.arange(self.coordinates) < lengths[:, None]] = keys

        probes, candidates = self._candidates(tile)
        counts = np.zeros(len(candidates), np.int64)
        position = 0
        while len(candidates) and position < self.coordinates:
            probe_keys = keys_by_frequency[probes, position : position + _STRIDE]
            hits = (
                keys_by_coordinate[candidates[:, None], probe_keys & _COORDINATE_MASK]
                == probe_keys
            )
            already_seen = hits.any(axis=1) & (
                position + hits.argmax(axis=1) < n_processed[probes]
            )
            counts = counts + hits.sum(axis=1)
            position = position + _STRIDE
            is_viable = ~already_seen & (
                counts + np.maximum(lengths[probes] - position, 0) >= min_collisions
            )
            probes = probes[is_viable]
            candidates = candidates[is_viable]
            counts = counts[is_viable]

        candidate_offsets = np.searchsorted(probes, np.arange(len(tile) + 1))
        candidate_ids = pa.ListArray.from_arrays(
            candidate_offsets, tile["doc_id"].to_numpy()[candidates]
        )
        result = tile.select(["key", "low", "high", "doc_id", "component"])
        return result.append_column("partners", candidate_ids).take(
            np.union1d(probes, candidates)
        )

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Pair low-block rows not yet ``settled`` with high-block rows they could still link to."""
        columns = ("component", "n_shingles", "block", "settled")
        components, sizes, blocks, is_settled = (
            tile[name].to_numpy() for name in columns
        )
        low_block = tile["low"][0].as_py()
        high_block = tile["high"][0].as_py()
        probes = np.flatnonzero((blocks == low_block) & ~is_settled)[:, None]
        candidates = np.flatnonzero(blocks == high_block)
        dedup_mask = (
            (low_block != high_block) | is_settled[candidates] | (probes < candidates)
        )
        size_mask = self._links(
            np.minimum(sizes[probes], sizes[candidates]),
            sizes[probes] + sizes[candidates],
        )
        probe_idx, candidate_idx = np.nonzero(
            dedup_mask & size_mask & (components[probes] != components[candidates])
        )
        return probes[probe_idx, 0], candidates[candidate_idx]

    def confirmed(self, tile: pa.Table) -> pa.Table:
        """Verify ``partners`` against their full ``shingles`` and return edges between components.

        Candidates that are already connected are skipped, so there are fewer edges than rows.
        """
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingles, offsets = unpack_sequences(tile["shingles"].combine_chunks(), "u8")
        shingle_sets = np.split(
            pa.array(shingles).dictionary_encode().indices.to_numpy(), offsets[1:-1]
        )
        sizes = np.diff(offsets)
        in_probe = np.zeros(len(shingles), bool)
        edges = []
        for probe, candidate_ids in enumerate(tile["partners"].to_numpy()):
            candidates = np.searchsorted(doc_ids, candidate_ids)
            candidates = candidates[components[candidates] != components[probe]]
            in_probe[shingle_sets[probe]] = True
            overlaps = np.array(
                [
                    np.count_nonzero(in_probe.take(shingle_sets[row]))
                    for row in candidates
                ],
                int,
            )
            in_probe[shingle_sets[probe]] = False
            for component in set(
                components[
                    candidates[self._links(overlaps, sizes[candidates] + sizes[probe])]
                ]
            ):
                edges.append((component, components[probe]))
                components[components == component] = components[probe]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    def _links(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (size_sums - overlaps)
