"""Turn raw documents into token ids: filter, deduplicate, mask credentials, mix and encode.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All but the last preserve the input columns. Null text is treated as empty but stays null, the
second stage deduplicates rows with the same id, and empty input produces empty output.

Executors retain buffers from one stage to the next, so the stages that run Python limit the
session's Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staymetrics.llm import recipe
from staymetrics.llm.batches import limit_arrow_batch_size
from staymetrics.llm.bpe import encode_documents
from staymetrics.llm.corpus import read_table, get_tokenizer_path
from staymetrics.llm.credentials import mask_credentials
from staymetrics.llm.near_duplicates import drop_near_duplicates
from staymetrics.sources.scratch import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the ``labels`` table and drop the documents it rejects."""
    limit_arrow_batch_size(spark)
    return recipe.quality_classifier(
        docs, read_table(spark, sf_dir, "labels")
    ).accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping rows. Documents with no credentials are unchanged."""
    return mask_credentials(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and languages to their target share of tokens."""
    limit_arrow_batch_size(spark)
    return recipe.build_balanced_mixture(docs).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, the BPE ``ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    limit_arrow_batch_size(spark)
    encoded = encode_documents(
        docs, get_tokenizer_path(recipe.BPE_RANKS), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "n_tokens", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, encode) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(encode(spark, docs, sf_dir))
