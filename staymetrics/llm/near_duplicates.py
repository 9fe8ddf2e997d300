"""Group near duplicates using an inverted-index join on MinHash signatures.

Each distinct shingle set is indexed by its keys, the (position, value) pairs of its signature. Two
signatures with enough collisions must share one of their rarest keys (prefix filtering), so only
those posting lists are joined. The join is split into tiles, each a pair of size-bounded blocks.
Collisions are counted per tile, and pairs that reach the threshold are verified on their full sets.

Large duplicate clusters never need an all-pairs comparison. Each member of a long posting list is
first compared with a small sample, which connects the cluster. The full join then skips all pairs
within the same connected component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staymetrics.functions.text import quoted
from staymetrics.llm.batches import make_text_udf
from staymetrics.llm.corpus import select_texts, sanitize_text
from staymetrics.llm.minhash import MinHash
from staymetrics.operators.components import connected_components
from staymetrics.operators.frames import union_by_name
from staymetrics.operators.skew import skew_join
from staymetrics.sources.scratch import Store, materialize, workspace

# Target number of shingles per block. Each document counts as at least DOCUMENT_SHINGLES.
BLOCK_SHINGLES = 1 << 20
DOCUMENT_SHINGLES = 1 << 11

# Posting lists longer than LONG_LIST are sampled first: each document is compared with about
# SAMPLE_BLOCK_SIZE others in each of up to SAMPLED_POSTING_LISTS of its long lists.
LONG_LIST = 3
SAMPLED_POSTING_LISTS = 3
SAMPLE_BLOCK_SIZE = 32

_TILE_KEYS = ("key", "low", "high")


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component is identified by its smallest id, and that document is kept. Words are
    split on ASCII whitespace, with A to Z lowercased. Text that is null or has no words matches
    nothing. Rows sharing an id count as one document, represented by one deterministically chosen
    text. Rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with workspace(docs.sparkSession) as store:
        with workspace(docs.sparkSession) as temp_store:
            sketches = temp_store(_compute_sketches(texts, minhash))
            doc_digests = store(sketches.drop("keys"))
            records = store(_build_prefix_records(sketches, minhash, temp_store))
        representatives = store(
            doc_digests.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(_find_components(texts, records, minhash, store), "doc_id", "left")
            .selectExpr("digest", "coalesce(component, doc_id) AS leader")
        )
        groups = skew_join(doc_digests, representatives, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(leader, doc_id) AS component_id"
        )
        return materialize(groups).withColumn("kept", F.expr("doc_id = component_id"))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, plus all rows with a null id.

    Among rows sharing an id, deterministically keep one whose text was used in the comparison.
    """
    kept_ids = find_near_duplicate_groups(docs, minhash).filter("kept").select("doc_id")
    row = F.struct(*map(quoted, docs.columns)).alias("row")
    rows = docs.select(F.col("doc_id").cast("bigint"), row)
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1")
    kept_duplicate_ids = materialize(
        kept_ids.join(duplicate_ids, "doc_id", "left_semi")
    )
    kept_unique_ids = materialize(
        kept_ids.join(kept_duplicate_ids, "doc_id", "left_anti")
    )
    sort_key = F.struct(_sketch_sort_key(), F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        rows.join(kept_duplicate_ids, "doc_id", "left_semi")
        .withColumn(
            "shingles",
            make_text_udf(minhash.shingles, "binary")(sanitize_text("row.text")),
        )
        .groupBy("row.doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    unique_rows = rows.join(kept_unique_ids, "doc_id", "left_semi")
    null_id_rows = rows.filter("doc_id IS NULL")
    return union_by_name(
        df.select("row") for df in (unique_rows, deduplicated, null_id_rows)
    ).select("row.*")


def _sketch_sort_key() -> Column:
    """Build a sort key on ``shingles`` that matches the sketch ordering for rows sharing an id."""
    return F.struct(F.length("shingles"), F.sha2("shingles", 256))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>"
    return (
        texts.mapInArrow(minhash.sketches, schema)
        .groupBy("doc_id")
        .agg(F.max(F.struct("n_shingles", "digest", "keys")).alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _find_components(
    texts: DataFrame, records: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` whose shingle set matches another.

    Lookup tables are materialized before joining so adaptive query execution can split skewed keys.
    """
    shingle_sets = store(_compute_shingle_sets(texts, records, minhash))

    def find_edges(tiles: DataFrame) -> DataFrame:
        base_schema = (
            "key bigint, low bigint, high bigint, doc_id bigint, component bigint"
        )
        candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
            lambda tile: minhash.colliding(tile),
            f"{base_schema}, partners array<bigint>",
        )
        with_shingles = candidates.join(shingle_sets, "doc_id").groupBy(*_TILE_KEYS)
        edge_schema = "node bigint, other bigint"
        return store(
            with_shingles.applyInArrow(
                lambda tile: minhash.confirmed(tile), edge_schema
            )
        )

    def compute_components(edges: DataFrame) -> DataFrame:
        return store(
            connected_components(edges).selectExpr("node AS doc_id", "component")
        )

    sampled_edges = find_edges(_sample_tiles(records))
    labelled = records.join(compute_components(sampled_edges), "doc_id", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    return compute_components(
        sampled_edges.union(find_edges(_remaining_tiles(labelled, store)))
    )


def _build_prefix_records(
    sketches: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return the distinct sets with enough shared ``keys`` (rarest first), and their ``prefix``."""
    distinct_sketches = store(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"))
        .drop("digest")
    )
    postings = distinct_sketches.selectExpr("doc_id", "explode(keys) AS key")
    shared_keys = store(
        postings.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1")
    )
    min_collisions = minhash.least_collisions
    block_share = (
        f"least(greatest(n_shingles, {DOCUMENT_SHINGLES}) / {BLOCK_SHINGLES}, 1)"
    )
    return (
        postings.join(shared_keys, "key")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"))
        .filter(F.size("lists") >= min_collisions)
        .join(distinct_sketches.drop("keys"), "doc_id")
        .selectExpr(
            "* EXCEPT (lists)",
            "lists.key AS keys",
            f"slice(lists, 1, size(lists) - {min_collisions} + 1) AS prefix",
            f"{block_share} AS block_share",
        )
    )


def _compute_shingle_sets(
    texts: DataFrame, records: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the full ``shingles`` for ``records``, to avoid storing them for every document."""
    return (
        texts.join(records.select("doc_id"), "doc_id")
        .withColumn("shingles", make_text_udf(minhash.shingles, "binary")("text"))
        .groupBy("doc_id")
        .agg(F.max_by("shingles", _sketch_sort_key()).alias("shingles"))
    )


def _sample_tiles(records: DataFrame) -> DataFrame:
    """Sample a few long posting lists per document and assign it to one small block in each.

    Most lists are sampled by key alone, so even members of a small group get compared. One is
    sampled independently per document, so two large groups that should merge get compared too.
    """

    def sample_lists(hash_cols: str, count: int) -> str:
        long_lists = f"filter(prefix, list -> list.length > {LONG_LIST})"
        ordered = f"sort_array(transform({long_lists}, list -> struct(xxhash64({hash_cols}), list)))"
        return f"slice({ordered}.list, 1, {count})"

    sampled = f"array_union({sample_lists('list.key', SAMPLED_POSTING_LISTS - 1)}, {sample_lists('list.key, doc_id', 1)})"
    num_blocks = f"ceil(length * greatest(block_share, 1 / {SAMPLE_BLOCK_SIZE}))"
    return (
        records.selectExpr("*", f"inline({sampled})")
        .withColumn("block", F.expr(f"pmod(xxhash64(key, doc_id), {num_blocks})"))
        .selectExpr(
            *(
                "key",
                "block AS low",
                "block AS high",
                "block",
                "doc_id",
                "n_shingles",
                "keys",
            ),
            *("doc_id AS component", "false AS settled", "0 AS passed"),
        )
    )


def _remaining_tiles(labelled: DataFrame, store: Store) -> DataFrame:
    """Build tiles covering all pairs in each prefix posting list, unless both are ``settled``.

    Settled documents belong to the list's largest component. They fill the last blocks, which are
    paired only with the first ``open_blocks`` blocks. A list that fits one block is a single tile.
    """
    entries = labelled.selectExpr(
        "*", "posexplode(prefix) AS (passed, list)"
    ).selectExpr("list.*", "doc_id", "component", "passed", "block_share")
    posting_hash = "xxhash64(key, doc_id)"
    block = f"""if(settled AND settled_blocks > 0,
        open_blocks + pmod({posting_hash}, settled_blocks), pmod({posting_hash}, open_blocks))"""
    paired_blocks = (
        "sequence(0, open_blocks + if(block < open_blocks, settled_blocks, 0) - 1)"
    )
    return (
        entries.join(store(_get_unresolved_posting_lists(entries)), "key")
        .join(labelled.select("doc_id", "n_shingles", "keys"), "doc_id")
        .withColumn("settled", F.expr("component = largest"))
        .withColumn("block", F.expr(block))
        .withColumn("met", F.explode(F.expr(paired_blocks)))
        .selectExpr(
            *(
                "key",
                "least(block, met) AS low",
                "greatest(block, met) AS high",
                "block",
            ),
            *("doc_id", "n_shingles", "keys", "component", "settled", "passed"),
        )
    )


def _get_unresolved_posting_lists(entries: DataFrame) -> DataFrame:
    """Return posting lists that span multiple components, keeping the first per set of members."""
    open_share = "share - largest.share"
    return (
        entries.groupBy("length", "key", "component")
        .agg(
            F.sum("block_share").alias("share"),
            F.bit_xor(F.xxhash64("doc_id")).alias("members"),
        )
        .groupBy("length", "key")
        .agg(
            F.count("*").alias("components"),
            F.sum("share").alias("share"),
            F.bit_xor("members").alias("members"),
            F.max(F.struct("share", "component")).alias("largest"),
        )
        .filter("components > 1")
        .groupBy("members", "largest", "share")
        .agg(F.min(F.struct("length", "key"))["key"].alias("key"))
        .selectExpr(
            "key",
            "largest.component AS largest",
            f"ceil({open_share}) AS open_blocks",
            "if(share > 1, ceil(largest.share), 0) AS settled_blocks",
        )
    )
