"""A wavelet matrix that stores IDs as bit planes and supports access, rank and select queries.

The first plane holds the most significant bit of every ID. The IDs are then stably partitioned,
zeros before ones, and the next plane holds the next bit. Queries map a position down the planes by
counting bits (rank) and back up by finding the n-th matching bit (select).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from staymetrics.llm.batches import lengths_to_offsets

# Bits per compressed block. A lookup decompresses one block per plane.
BLOCK_BITS = 1 << 17


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored as independently compressed ``blocks``.

    ``zeros`` and ``ones`` hold the cumulative counts before each block, followed by the totals.
    """

    blocks: Sequence[bytes]
    zeros: Sequence[int]
    ones: Sequence[int]

    @classmethod
    def of(cls, bits: np.ndarray, block_bits: int) -> BitPlane:
        """Compress a non-empty array of booleans."""
        chunks = [
            bits[start : start + block_bits]
            for start in range(0, len(bits), block_bits)
        ]
        ones = lengths_to_offsets([np.count_nonzero(chunk) for chunk in chunks])
        zeros = lengths_to_offsets([len(chunk) for chunk in chunks]) - ones
        compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        blocks = [compress(np.packbits(chunk)) for chunk in chunks]
        return cls(blocks, zeros.tolist(), ones.tolist())

    def interleave(self, zero_values: np.ndarray, one_values: np.ndarray) -> np.ndarray:
        """Scatter the two arrays to the positions of the zero and one bits, preserving order."""
        merged = np.empty(len(zero_values) + len(one_values), zero_values.dtype)
        for block_idx, (zeros, ones) in enumerate(zip(self.zeros[:-1], self.ones[:-1])):
            bits = self._block(block_idx)
            block = merged[zeros + ones :]
            block[np.flatnonzero(~bits)] = zero_values[
                zeros : self.zeros[block_idx + 1]
            ]
            block[np.flatnonzero(bits)] = one_values[ones : self.ones[block_idx + 1]]
        return merged

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the one bits before each position. A position may equal the plane's length."""
        starts = np.add(self.zeros[:-1], self.ones[:-1])
        ranks = np.empty(len(positions), np.int64)
        for block_idx, mask in _group_by_block(starts, positions):
            local_ranks = lengths_to_offsets(self._block(block_idx))
            ranks[mask] = (
                self.ones[block_idx] + local_ranks[positions[mask] - starts[block_idx]]
            )
        return ranks

    def select(self, bit: bool, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` for each zero-based n in ``ordinals``."""
        counts = self.ones if bit else self.zeros
        positions = np.empty(len(ordinals), np.int64)
        for block_idx, mask in _group_by_block(counts[:-1], ordinals):
            offsets = np.flatnonzero(self._block(block_idx) == bit)[
                ordinals[mask] - counts[block_idx]
            ]
            positions[mask] = self.zeros[block_idx] + self.ones[block_idx] + offsets
        return positions

    def _block(self, block_idx: int) -> np.ndarray:
        length = sum(
            counts[block_idx + 1] - counts[block_idx]
            for counts in (self.zeros, self.ones)
        )
        packed_bits = np.frombuffer(
            zstandard.decompress(self.blocks[block_idx]), np.uint8
        )
        return np.unpackbits(packed_bits, count=length).view(bool)


def _group_by_block(
    starts: Sequence[int], values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    block_indices = np.searchsorted(starts, values, side="right") - 1
    return ((idx, block_indices == idx) for idx in np.unique(block_indices).tolist())


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of IDs stored as one plane per bit, most significant bit first."""

    planes: Sequence[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray, block_bits: int = BLOCK_BITS) -> WaveletMatrix:
        """Build a wavelet matrix from a non-empty sequence of unsigned IDs."""
        max_id = int(ids.max())
        ids, planes = ids.astype(np.min_scalar_type(max_id)), []
        # Partition one block at a time so that its indices fit in the CPU cache.
        blocks = [
            slice(start, start + block_bits) for start in range(0, len(ids), block_bits)
        ]
        for shift in reversed(range(max(max_id.bit_length(), 1))):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits, block_bits))
            masks = (~bits, bits)
            ids = np.concatenate(
                [ids[block].compress(mask[block]) for mask in masks for block in blocks]
            )
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].zeros[-1] + self.planes[0].ones[-1]

    def decode(self) -> np.ndarray:
        """Reconstruct the sequence by inverting each stable partition, last plane first."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            zero_values, one_values = np.split(ids, [plane.zeros[-1]])
            one_values |= 1 << shift
            ids = plane.interleave(zero_values, one_values)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ID at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ranks, next_ranks = np.split(
                plane.rank(np.concatenate([positions, positions + 1])), 2
            )
            ids = 2 * ids + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, plane.zeros[-1] + ranks, positions - ranks
            )
        return ids

    def count(self, token: int) -> int:
        """Count the occurrences of a token ID."""
        start, stop = self._final_range(token)
        return stop - start

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of a token ID in ascending order."""
        positions = np.arange(*self._final_range(token))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(token >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.zeros[-1])
        return positions

    def _final_range(self, token: int) -> list[int]:
        """Return the half-open range that a token ID occupies after the last stable partition."""
        if not 0 <= token < 1 << len(self.planes):
            return [0, 0]
        bounds = np.array([0, len(self)])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ranks = plane.rank(bounds)
            bounds = plane.zeros[-1] + ranks if token >> shift & 1 else bounds - ranks
        return bounds.tolist()
