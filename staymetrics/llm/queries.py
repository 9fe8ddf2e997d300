"""Queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staymetrics.llm import bpe, credentials, language_model, recipe, sharding
from staymetrics.llm.corpus import in_fold, read_table, select_texts, get_tokenizer_path
from staymetrics.llm.near_duplicates import find_near_duplicate_groups
from staymetrics.llm.neighbours import find_nearest_neighbours
from staymetrics.llm.quality import QUALITY_THRESHOLD
from staymetrics.llm.token_store import TokenStore
from staymetrics.sources.scratch import create_scratch_folder

STORE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 16

# Vectors whose id is a multiple of this interval are used as queries, with k = NEIGHBOURS.
QUERY_SAMPLE_INTERVAL = 50
NEIGHBOURS = 5

# The fold (one fifth of the documents) held out from language model training.
LANGUAGE_MODEL_FOLD = 1


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token shards and read back each document's offset, token count and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = f"{create_scratch_folder(spark, 'tokens')}/shards"
    store = TokenStore.write(
        docs, output_dir, get_tokenizer_path(STORE_TOKENIZER), END_ID
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        docs, get_tokenizer_path(recipe.BPE_RANKS), round_trip=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the size and checksum of its text."""
    metadata = select_texts(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "'rows' AS law",
    )
    assigned = sharding.assign_shards(
        metadata, SHARDS, ("doc_id", "size", "text_crc32")
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of self-identifying kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_kinds = credentials.BASE_KINDS
    return credentials.find_credentials(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = recipe.quality_classifier(docs, read_table(spark, data_dir, "labels"))
    held_out = in_fold(recipe.QUALITY_FOLD).alias("held_out")
    scored = docs.select("doc_id", held_out, classifier.score().alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copies in the balanced mixture."""
    mixture = recipe.build_balanced_mixture(read_table(spark, data_dir, "documents"))
    languages = F.lit(list(mixture.classifier.domains)).cast("array<string>")
    posteriors_json = F.to_json(F.map_from_arrays(languages, "posteriors"))
    return mixture.rates().withColumn("posteriors", posteriors_json)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query vector's nearest neighbours among all embeddings by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(f"vec_id % {QUERY_SAMPLE_INTERVAL} = 0"), vectors, NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under the token-count and hidden Markov models."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, in_fold(LANGUAGE_MODEL_FOLD))
