"""Document fingerprinting with spot signatures (Theobald, Siddharth and Paepcke, 2008).

A *spot signature* is a stop word, the anchor, plus the chain of content words that follows it.
Stop words are frequent in prose and rare in menus and lists, so a page's signatures represent
its main content. A document's fingerprint is the set of its signatures.

Sets of very different lengths cannot be similar, so they are grouped into *length partitions*.
A set can only match sets in the same partition or the two adjacent ones.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.batches import (
    Words,
    hash_words,
    lengths_to_offsets,
    offsets_to_sequence_ids,
    mix64,
    sorted_distinct,
    make_text_udf,
)
from staymetrics.llm.corpus import COMMON_WORDS, sanitize_text
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import materialize

SIGNATURE_BITS = 48

# Best-performing similarity threshold for duplicate detection, as reported in the paper.
MATCH_SIMILARITY = 0.44

# Characters trimmed from words: ASCII punctuation, quotes, dashes, ellipsis, Spanish opening marks.
_PUNCTUATION = string.punctuation + "«»‘’“”„–—…¡¿"


@dataclass(frozen=True)
class SpotSigs:
    """Build signatures from an anchor and ``chain`` content words, with a stride of ``distance``."""

    anchors: tuple[str, ...] = tuple(COMMON_WORDS)
    chain: int = 3
    distance: int = 1

    def fingerprint(self, col_name: str = "text") -> Column:
        """Return the distinct signature hashes of a text column, in ascending order.

        Case and surrounding punctuation are ignored. Chains are truncated at the end of the text.
        If a text has no signatures, every word is treated as an anchor, so only null and wordless
        texts have an empty fingerprint. Identical texts have identical fingerprints.
        """
        return make_text_udf(self._signatures, "array<bigint>")(sanitize_text(col_name))

    def _signatures(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        lowercased = pc.utf8_lower(words.distinct)
        trimmed = pc.utf8_trim(lowercased, _PUNCTUATION)
        is_punctuation = pc.equal(trimmed, "")
        hashes = hash_words(pc.if_else(is_punctuation, lowercased, trimmed))[
            words.codes
        ]
        is_anchor = np.array(pc.is_in(trimmed, pa.array(self.anchors, trimmed.type)))[
            words.codes
        ]
        is_content = ~is_anchor & ~np.array(is_punctuation)[words.codes]

        text_ids = offsets_to_sequence_ids(words.offsets)
        content_offsets = lengths_to_offsets(is_content)
        chain_starts = content_offsets[1:]
        content_ends = content_offsets[words.offsets[1:]][text_ids]
        is_spot = is_anchor & (chain_starts + self.distance <= content_ends)
        is_spot |= (np.bincount(text_ids[is_spot], minlength=len(texts)) == 0)[text_ids]

        spot_indices = np.flatnonzero(is_spot)
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        signatures = hashes[spot_indices]
        for step in range(1, self.chain + 1):
            indices = chain_starts[spot_indices] + step * self.distance - 1
            signatures = (
                mix64(signatures)
                + content_hashes[
                    np.where(indices < content_ends[spot_indices], indices, -1)
                ]
            )
        signatures = (mix64(signatures) >> np.uint64(64 - SIGNATURE_BITS)).astype(
            np.int64
        )
        keys = sorted_distinct(text_ids[spot_indices] << SIGNATURE_BITS | signatures)
        offsets = np.searchsorted(keys >> SIGNATURE_BITS, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, keys & ((1 << SIGNATURE_BITS) - 1))


def as_text(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return F.array_join(
        F.transform(fingerprint, lambda signature: F.hex(signature)), " "
    )


def length_partition(fingerprint: Column, threshold: float) -> Column:
    """Return a fingerprint's length partition. Bounds grow by a factor just over ``1 / threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return F.floor(
        F.log(F.greatest(F.size(fingerprint), F.lit(1))) / log(1.001 / threshold)
    )


def likeness(left: Column, right: Column, threshold: float) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    Pairs whose lengths rule out reaching ``threshold`` score 0 without computing the intersection.
    """
    sizes = F.size(left), F.size(right)
    partition_distance = F.abs(
        length_partition(left, threshold) - length_partition(right, threshold)
    )
    intersection_size = F.size(F.array_intersect(left, right))
    return (
        F.when(F.greatest(*sizes) == 0, 1.0)
        .when(
            (partition_distance > 1)
            | (F.least(*sizes) / F.greatest(*sizes) < threshold),
            0.0,
        )
        .otherwise(intersection_size / (sizes[0] + sizes[1] - intersection_size))
    )


def find_matches(
    queries: DataFrame,
    docs: DataFrame,
    threshold: float = MATCH_SIMILARITY,
    spot_sigs: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Return ``query_id``, ``doc_id`` and ``likeness`` for every matching query-document pair.

    Uses prefix filtering: matching sets share a signature in their prefixes, so only prefixes are
    indexed, by length partition. Rows with a null id or no words never match. For duplicate ids, a
    pair gets the maximum similarity across its rows. Other columns are ignored.
    """

    def compute_fingerprints(df: DataFrame) -> DataFrame:
        valid_df = df.filter("doc_id IS NOT NULL")
        return materialize(
            valid_df.select("doc_id", spot_sigs.fingerprint().alias("spots")).distinct()
        )

    def build_prefix_index(df: DataFrame, radius: int) -> DataFrame:
        partition = length_partition(F.col("spots"), threshold)
        prefix = F.slice(
            "spots", 1, F.ceil(F.size("spots") * (1 - threshold)).cast("int") + 1
        )
        postings_df = df.select(
            "doc_id", partition.alias("own"), F.explode(prefix).alias("signature")
        )
        nearby_partitions = (
            f"explode(sequence(own - {radius}, own + {radius})) AS partition"
        )
        return postings_df.selectExpr("doc_id", "signature", nearby_partitions)

    query_sigs_df = compute_fingerprints(queries)
    doc_sigs_df = compute_fingerprints(docs)
    probes_df = build_prefix_index(query_sigs_df, 1).withColumnRenamed(
        "doc_id", "query_id"
    )
    collisions_df = skew_join(
        build_prefix_index(doc_sigs_df, 0), probes_df, ["signature", "partition"]
    )
    candidates_df = materialize(
        collisions_df.select("query_id", "doc_id").distinct()
    ).join(doc_sigs_df, "doc_id")
    return (
        skew_join(
            candidates_df, query_sigs_df.toDF("query_id", "asked_spots"), "query_id"
        )
        .groupBy("query_id", "doc_id")
        .agg(
            F.max(likeness(F.col("asked_spots"), F.col("spots"), threshold)).alias(
                "likeness"
            )
        )
        .filter(F.col("likeness") >= threshold)
    )
