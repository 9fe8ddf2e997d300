"""Array helpers for processing Arrow batches of text in Spark tasks.

Variable-length sequences are stored as one flat array with *offsets*: sequence ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Target amount of text per slice. Texts are never split, so a single text can exceed this.
SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, which caps a slice at 4,096 rows.
ROW_BYTES = 512

# Maximum Arrow batch size sent to a Python worker. The executor holds several off-heap copies.
BATCH_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_Source = TypeVar("_Source")
_Built = TypeVar("_Built")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to ``BATCH_BYTES``, unless already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[_Source], _Built], source: _Source
) -> Callable[[], _Built]:
    """Return a getter that lazily evaluates ``factory(source)`` once per Python worker.

    Workers retain a broadcast value across tasks that use it, so the result is cached inside it.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> _Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each position in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks that exceed ``limit`` by less than their last item."""
    bins = lengths_to_offsets(sizes)[:-1] // limit
    starts = np.flatnonzero(np.diff(bins, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds about ``SLICE_BYTES``."""
    return (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield contiguous slices of whole texts, each of about ``SLICE_BYTES``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy() + ROW_BYTES, SLICE_BYTES)


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each numeric sequence into one Arrow binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_sequences(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array, which must have no nulls, into flat values and offsets."""
    array = array.cast(pa.binary())
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(array) + 1, 4 * array.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, where ``codes`` index into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace (space and U+0009 to U+000D)."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)
