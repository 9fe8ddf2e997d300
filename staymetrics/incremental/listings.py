"""The listings table, with one current row per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staymetrics.operators.frames import greatest_per_key
from staymetrics.schemas import APARTMENTS
from staymetrics.sources.scratch import materialize
from staymetrics.sources.versioned import (
    DEFAULT_NUM_BUCKETS,
    VersionedTable,
    hash_buckets,
)

_STORED_SCHEMA = f"{APARTMENTS.typed_schema}, update_id bigint"

# Ordering columns that select a listing's latest row. Rows from the original table have a null
# update_id, so a same-day edit takes precedence; the last four columns are only tie-breakers.
PRECEDENCE = (
    "last_modified_timestamp",
    "update_id",
    "price",
    "title",
    "is_active",
    "listing_created_on",
)


class ListingTable:
    """The most recently modified row of each listing.

    A merge reads only the buckets containing its keys, and writes only rows that rank above the
    stored ones by ``PRECEDENCE``. Merges are therefore idempotent and independent of order and
    batching, and stale edits are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = DEFAULT_NUM_BUCKETS
    ) -> None:
        bucketing = hash_buckets("id", buckets=buckets)
        self.stored = VersionedTable(
            spark, folder, _STORED_SCHEMA, _get_latest_listings, bucketing
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows from curated listings or curated edits."""
        source = materialize(
            _get_latest_listings(updates.to(StructType.fromDDL(_STORED_SCHEMA)))
        )
        precedence = F.struct(*PRECEDENCE)
        target = self.stored.read(keys=source.select("id"))
        upserts = source.join(
            target.select("id", precedence.alias("to_beat")), "id", "left"
        ).filter(F.col("to_beat").isNull() | (precedence > F.col("to_beat")))
        self.stored.add(upserts, "merge", skip_empty=True)
        self.stored.compact()

    def read(self) -> DataFrame:
        """Return the current listings, each with the ``update_id`` of its last applied edit."""
        return self.stored.read()


def _get_latest_listings(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, ["id"], PRECEDENCE)
