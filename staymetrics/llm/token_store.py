"""Store a tokenized corpus as searchable shards, with one compressed wavelet matrix per file.

Each shard is a single-row Parquet file, so Spark's writer handles the commit on any file system,
even after executor loss, and shard metadata can be read without loading the bit planes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staymetrics.llm.batches import (
    lengths_to_offsets,
    pack_sequences,
    cache_per_worker,
    split_text_batches,
)
from staymetrics.llm.corpus import select_texts
from staymetrics.llm.tokenizing import wordwise_tokenizer
from staymetrics.llm.wavelet import BitPlane, WaveletMatrix
from staymetrics.llm.word_memory import WordCache

SHARD_TOKENS = 1 << 21

# A "part" is the range partition of document IDs written by one task.
_SHARD_SCHEMA = """
    start_in_part bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    planes array<struct<blocks: array<binary>, zeros: array<bigint>, ones: array<bigint>>>
"""


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """A folder of token shards. A *position* is a zero-based token index across all shards."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_token_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> TokenStore:
        """Tokenize each text, append ``eos_token_id`` and write the shards to a new folder.

        Each row is one document. Documents are sorted by ascending ``doc_id``, with nulls first
        and duplicate IDs adjacent. A shard is closed after the document that brings it to at least
        ``shard_tokens``. Null or empty text produces only the EOS token, and empty input produces
        an empty store. Other columns are ignored.
        """
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        get_tokenizer = cache_per_worker(
            docs.sparkSession, wordwise_tokenizer, tokenizer_json
        )
        schema = StructType.fromDDL(_SHARD_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _build_shard_rows(
                _encode_batches(batches, get_tokenizer(), eos_token_id), shard_tokens
            ):
                yield pa.RecordBatch.from_pylist([shard], arrow_schema)

        # The input partition ID only spreads out exact duplicates, whose order is irrelevant.
        sort_keys = ("doc_id", "text_hash", "origin")
        (
            select_texts(docs)
            .withColumns(
                {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(build_shards, schema)
            .withColumn("part", F.spark_partition_id())
            .write.option("maxRecordsPerFile", 1)
            .parquet(folder)
        )
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` position, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: _Shard) -> list:
            ids = pack_sequences(shard.matrix.decode().astype("<u4"), shard.offsets)
            return [
                shard.doc_ids,
                shard.start + shard.offsets[:-1],
                np.diff(shard.offsets),
                ids,
            ]

        schema_ddl = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _query_shards(self._shards(), decode_documents, schema_ddl)

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return the ``token`` at each ``position`` in the half-open range ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> list:
            bounds = np.clip(
                [start - shard.start, stop - shard.start], 0, len(shard.matrix)
            )
            local_positions = np.arange(*bounds)
            return [shard.start + local_positions, shard.matrix.access(local_positions)]

        matching_shards = self._shards().where(
            f"start < {stop} AND start + n_tokens > {start}"
        )
        # Predicate pushdown on a stored column lets the scan skip other partitions' bit planes.
        part_filter = F.col("part").between(
            *matching_shards.selectExpr("min(part)", "max(part)").first()
        )
        return _query_shards(
            matching_shards.where(part_filter),
            read_tokens,
            "position bigint, token bigint",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each requested ``token``, using only rank queries."""
        unique_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> list:
            return [
                unique_tokens,
                [shard.matrix.count(token) for token in unique_tokens],
            ]

        shard_counts = _query_shards(
            self._shards(), count_tokens, "token bigint, count bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: _Shard) -> list:
            positions = shard.matrix.occurrences(token)
            doc_idx = np.searchsorted(shard.offsets, positions, side="right") - 1
            return [
                shard.start + positions,
                shard.doc_ids.take(doc_idx),
                positions - shard.offsets[doc_idx],
            ]

        return _query_shards(
            self._shards(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _shards(self) -> DataFrame:
        """Read shards with their global ``start``. The window and broadcast use one row per part."""
        shards = self.spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
            self.folder
        )
        part_sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_offset = F.sum("size").over(Window.orderBy("part")) - F.col("size")
        joined = shards.join(
            F.broadcast(part_sizes.select("part", part_offset.alias("before"))), "part"
        )
        return joined.withColumn("start", F.col("before") + F.col("start_in_part"))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: WordCache, eos_token_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in split_text_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        starts = offsets + np.arange(len(offsets))
        yield from zip(
            batch["doc_id"].to_pylist(), np.split(ids_with_eos, starts[1:-1])
        )


def _build_shard_rows(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[dict]:
    start = 0
    while True:
        doc_ids, sequences, n_tokens = [], [], 0
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            sequences.append(ids)
            n_tokens += len(ids)
            if n_tokens >= shard_tokens:
                break
        if not sequences:
            return
        matrix = WaveletMatrix.of(np.concatenate(sequences))
        yield {
            "start_in_part": start,
            "n_tokens": n_tokens,
            "doc_ids": doc_ids,
            "lengths": [len(ids) for ids in sequences],
            "planes": [asdict(plane) for plane in matrix.planes],
        }
        start += n_tokens


def _query_shards(
    shards: DataFrame, query_fn: Callable[[_Shard], list], schema_ddl: str
) -> DataFrame:
    """Apply ``query_fn`` to each shard. It must return a list of columns matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def query_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            matrix = WaveletMatrix(
                [BitPlane(**plane) for plane in row["planes"].as_py()]
            )
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            shard = _Shard(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)
            yield pa.record_batch(query_fn(shard), schema=arrow_schema)

    return shards.select("start", "doc_ids", "lengths", "planes").mapInArrow(
        query_partition, schema
    )
