"""Helpers to read and normalize documents, and draw bounded samples for training classifiers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.operators.frames import create_small_dataframe
from staymetrics.sources.scratch import Store

# Articles, conjunctions, prepositions and auxiliary verbs of English, German, French and Spanish.
COMMON_WORDS = """
    the a an and or of to in on at by for from with as that this it is are was were be have has
    der die das den dem des ein eine und oder von zu mit auf für im als sich nicht ist sind
    le la les un une et ou de du au en dans pour sur que qui pas est sont
    el los las una y del al con por para se es son
""".split()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a corpus folder: ``documents``, ``labels`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column_name: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int, store: Store
) -> DataFrame:
    """Sample whole documents by hash within both limits, as ``doc_id``, ``label`` and ``text``.

    Null labels and ids are excluded. Duplicate ids resolve to the maximum label and text.
    """
    sort_keys = (F.xxhash64("doc_id"), "doc_id")
    texts = select_texts(docs)
    eligible = store(
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
    )
    # Only the lowest hashes can be sampled, so filter out the other rows before sorting.
    fraction = 4 * (max_documents + 10) / max(eligible.count(), 1)
    sampled_labels = (
        eligible.filter(sort_keys[0] / 2.0**64 + 0.5 <= fraction)
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    sample = store(
        labelled_texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    selected_ids, remaining_bytes = [], max_bytes
    for _, doc_id, size in sorted(
        sample.select(*sort_keys, F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            selected_ids.append((doc_id,))
            remaining_bytes -= size
    selected_ids_df = create_small_dataframe(
        docs.sparkSession, selected_ids, "doc_id bigint"
    )
    return sample.join(F.broadcast(selected_ids_df), "doc_id")
