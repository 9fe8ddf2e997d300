"""Score texts with a hidden Markov language model trained on the corpus itself.

Each text is tokenized into ASCII-lowercased words plus an end-of-sequence (EOS) token. States emit
*symbols*: EOS, one per frequent word, or a shared rare-word symbol. Individual rare words are
modelled by their exact counts, which stay in a DataFrame. The model is therefore a proper
distribution over the full vocabulary, while only its bounded-size part is shipped to executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.llm.batches import (
    Words,
    lengths_to_offsets,
    pack_sequences,
    chunk_by_size,
    split_text_batches,
    unpack_sequences,
)
from staymetrics.llm.corpus import sanitize_text
from staymetrics.llm.markov import HiddenMarkov
from staymetrics.sources.scratch import materialize, workspace

# Additive smoothing pseudocount per token. All unseen tokens share a single pseudocount.
SMOOTHING = 0.5

# Training splits sequences into segments of this length to bound memory; scoring never splits them.
SEGMENT_TOKENS = 256
_TOKENS_PER_BATCH = 1 << 18

# Longer words never get their own symbol, which also bounds the symbol table's size in bytes.
_SYMBOL_BYTES = 64

_END, _RARE, _FIRST_WORD = range(3)


@dataclass(frozen=True)
class _Vocabulary:
    """Symbol table: frequent ``words``, per-symbol ``counts`` and the ``distinct`` token count."""

    words: pa.Array
    counts: np.ndarray
    distinct: int

    @classmethod
    def of(cls, word_counts_df: DataFrame, n_texts: int, max_words: int) -> _Vocabulary:
        n_words, n_distinct = word_counts_df.selectExpr(
            "coalesce(sum(count), 0)", "count(*)"
        ).first()
        short_words_df = word_counts_df.filter(F.octet_length("word") <= _SYMBOL_BYTES)
        # Filter by a minimum count first; otherwise every partition would send a full top-k list.
        top_counts_df = (
            short_words_df.select("count")
            .distinct()
            .orderBy(F.desc("count"))
            .limit(max_words)
        )
        (min_count,) = top_counts_df.selectExpr("coalesce(min(count), 0)").first()
        eligible_df = short_words_df.filter(F.col("count") >= min_count)
        top_rows = (
            eligible_df.orderBy(F.desc("count"), "word").limit(max_words).collect()
        )
        counts = [row["count"] for row in top_rows]
        words = pa.array([row.word for row in top_rows], pa.string())
        symbol_counts = np.array([n_texts, n_words - sum(counts), *counts])
        return cls(words, symbol_counts, n_distinct + (n_texts > 0))

    @property
    def total_mass(self) -> float:
        return self.counts.sum() + SMOOTHING * (self.distinct + 1)

    @property
    def masses(self) -> np.ndarray:
        """Smoothed token counts, aggregated by symbol."""
        masses = self.counts + SMOOTHING
        masses[_RARE] += SMOOTHING * max(self.distinct - len(self.words) - 1, 0)
        return masses

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its packed ``symbols`` and the list of its ``rare`` words."""
        for batch in split_text_batches(batches):
            words = Words.of(pc.ascii_lower(batch["text"]))
            symbol_ids = pc.add(pc.index_in(words.distinct, self.words), _FIRST_WORD)
            symbols = symbol_ids.fill_null(_RARE).to_numpy().astype("<u2")[words.codes]
            is_rare = symbols == _RARE
            rare_words = pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[words.offsets],
                words.distinct.take(words.codes[is_rare]),
            )
            symbols_with_eos = np.insert(symbols, words.offsets[1:], _END)
            sequences = pack_sequences(
                symbols_with_eos, lengths_to_offsets(words.lengths + 1)
            )
            metadata = batch.drop_columns("text")
            yield metadata.append_column("symbols", sequences).append_column(
                "rare", rare_words
            )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    n_states: int = 12,
    symbol_words: int = 16_384,
    iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under a smoothed unigram baseline
    (``base_score``) and the HMM (``score``). A null or empty text is a single EOS token. Each row
    is counted and scored separately, regardless of its id; other columns are ignored. With no
    training rows, all tokens are unknown and the scores depend only on smoothing.
    """
    if not 0 <= symbol_words <= 2**16 - _FIRST_WORD:
        raise ValueError(f"symbol_words must be 0 to {2**16 - _FIRST_WORD}")
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    train_df = texts_df.filter("NOT held_out")
    with workspace(docs.sparkSession) as store:
        partial_counts_df = train_df.select("text").mapInArrow(
            _count_words, "word string, count bigint"
        )
        word_counts_df = store(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
        )
        vocabulary = _Vocabulary.of(word_counts_df, train_df.count(), symbol_words)
        schema = "doc_id bigint, held_out boolean, symbols binary, rare array<string>"
        encoded_df = texts_df.mapInArrow(vocabulary.encode, schema)
        encoded_df = store(
            encoded_df.withColumn("row", F.monotonically_increasing_id())
        )

        frequencies = vocabulary.masses / vocabulary.masses.sum()
        model = HiddenMarkov.random(frequencies, n_states, seed)
        for _ in range(iterations):
            counts = _compute_expected_counts(
                encoded_df.filter("NOT held_out").select("symbols"), model
            )
            model = HiddenMarkov.from_counts(counts, frequencies)
        return materialize(
            _compute_scores(encoded_df, word_counts_df, vocabulary, model)
        )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = Words.of(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _compute_expected_counts(
    sequences_df: DataFrame, model: HiddenMarkov
) -> np.ndarray:
    """Run one Baum-Welch E-step: aggregate counts per task, then shuffle to sum by matrix row."""
    n_states = len(model.initial)
    shape = (1 + n_states + len(model.emissions), n_states)
    state_cols = [f"state_{state}" for state in range(n_states)]

    def accumulate_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = unpack_sequences(batch["symbols"], "<u2")
            segment_starts = (
                np.arange(*bounds, SEGMENT_TOKENS)
                for bounds in zip(offsets, offsets[1:])
            )
            segment_offsets = np.concatenate([*segment_starts, offsets[-1:]])
            for chunk in chunk_by_size(np.diff(segment_offsets), _TOKENS_PER_BATCH):
                counts += model.expected_counts(
                    symbols, segment_offsets[chunk.start : chunk.stop + 1]
                )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *counts[nonzero_rows].T], ["line", *state_cols]
        )

    schema = ", ".join(["line bigint", *(f"{name} double" for name in state_cols)])
    totals = (
        sequences_df.mapInArrow(accumulate_counts, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["line"].to_numpy()] = np.column_stack(totals.columns[1:])
    return counts


def _compute_scores(
    encoded_df: DataFrame,
    word_counts_df: DataFrame,
    vocabulary: _Vocabulary,
    model: HiddenMarkov,
) -> DataFrame:
    """Score symbols within tasks and rare words with a join, then sum the two scores."""
    is_known = vocabulary.counts > 0
    log_counts = np.log10(vocabulary.masses)
    is_known[_RARE], log_counts[_RARE] = False, 0

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols, offsets = unpack_sequences(batch["symbols"], "<u2")
            sequences = np.split(symbols, offsets[1:-1])
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("row", "doc_id", "held_out")},
                    "n_tokens": np.diff(offsets),
                    "known": [
                        np.count_nonzero(is_known.take(sequence))
                        for sequence in sequences
                    ],
                    "log_counts": [
                        log_counts.take(sequence).sum() for sequence in sequences
                    ],
                    "likelihood": model.log10_likelihoods(symbols, offsets),
                }
            )

    symbol_scores_df = encoded_df.drop("rare").mapInArrow(
        score_batches,
        """row bigint, doc_id bigint, held_out boolean, n_tokens bigint, known bigint,
        log_counts double, likelihood double""",
    )
    rare_word_scores_df = (
        encoded_df.selectExpr("row", "explode(rare) AS word")
        .join(word_counts_df, "word", "left")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare"),
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias(
                "rare_log_counts"
            ),
        )
    )
    log_total_mass = log10(vocabulary.total_mass)
    log_rare_mass = log10(vocabulary.masses[_RARE])
    return (
        symbol_scores_df.join(rare_word_scores_df, "row", "left")
        .fillna(0, ["rare", "rare_known", "rare_log_counts"])
        .selectExpr(
            *("doc_id", "held_out", "n_tokens", "known + rare_known AS n_known"),
            f"{vocabulary.counts.sum()}L AS train_tokens",
            f"log_counts + rare_log_counts - n_tokens * {log_total_mass}D AS base_score",
            f"likelihood + rare_log_counts - rare * {log_rare_mass}D AS score",
        )
    )
