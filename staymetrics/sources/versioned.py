"""Versioned Parquet tables for jobs that may be interrupted and retried at any point."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staymetrics.operators.frames import create_small_dataframe
from staymetrics.operators.skew import skew_join
from staymetrics.sources.files import FileSystem
from staymetrics.sources.scratch import materialize

DEFAULT_NUM_BUCKETS = 16
SINGLE_BUCKET_EXPR = "0"

# Compaction threshold: this many same-tier parts in a bucket are merged into one next-tier part.
# A row is therefore rewritten once per eightfold increase in the number of writes, and a reader
# scans fewer than this many parts per tier.
PARTS_PER_TIER = 8

# Number of most recent versions retained for reading.
KEPT_VERSIONS = 16

_BUCKET_COLUMN = "_bucket"


def hash_buckets(*keys: str, buckets: int = DEFAULT_NUM_BUCKETS) -> str:
    """Return a SQL expression that hashes keys evenly into buckets."""
    return f"pmod(xxhash64({', '.join(keys)}), {buckets})"


class VersionExpired(LookupError):
    """Raised when the requested version is no longer retained."""


class Commit(NamedTuple):
    """Metadata for one table version. ``parts`` maps each bucket to ``{write directory: tier}``.

    ``added`` is the directory of the rows this commit appended, if any. ``label`` identifies the
    latest append, so a retried job can detect work it has already committed.
    """

    version: int
    label: str | None
    added: str | None
    parts: Mapping[str, Mapping[str, int]]


class VersionedTable:
    """A single-writer, merge-on-read table split into buckets of a few parts each.

    Writes are atomic: each goes to a new directory and becomes visible only once its commit file
    exists. ``fold`` merges rows with the same key across writes, so an upsert stores only the
    affected keys; rows within a single write must already be merged. ``bucket_by`` is a SQL
    expression that derives a small bucket ID from the key alone, and must never change.

    The writer deletes the parts and commits it created once no retained version references them.
    Files from earlier processes are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        bucket_by: str = SINGLE_BUCKET_EXPR,
    ) -> None:
        self._spark = spark
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self._schema = schema
        self._fold = fold
        self._bucket_by = bucket_by
        self._own_paths: set[str] = set()

    def latest(self) -> Commit:
        """Return the latest commit, which has version 0 if the table was never written.

        Uses the ``_latest`` hint file, when available, to avoid a directory listing.
        """
        hint_path = f"{self._folder}/_latest"
        version = int(
            self._files.exists(hint_path) and self._files.read_text(hint_path) or 0
        )
        if not version:
            filenames = self._files.names(f"{self._folder}/_commits")
            version = max(
                (int(name) for name in filenames if name.isdigit()), default=0
            )
        while self._files.exists(self._commit_path(version + 1)):
            version += 1
        return self._commit(version)

    def version(self) -> int:
        """Return the current version number."""
        return self.latest().version

    def read(
        self, version: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest or a retained version, optionally filtered to the given ``keys``.

        With ``keys``, only the matching buckets are scanned and rows are filtered before merging.
        """
        parts = (
            self.latest() if version is None else self._kept_from(version)[0]
        ).parts
        if keys is not None and parts:
            keys = materialize(keys.distinct())
            parts = self._touched(parts, keys)
        return self._folded(parts, keys)

    def read_buckets_of(self, keys: DataFrame) -> DataFrame:
        """Read all rows in the buckets that ``keys`` map to, using that DataFrame's session."""
        return self._folded(
            self._touched(self.latest().parts, keys), spark=keys.sparkSession
        )

    def added_since(self, version: int) -> DataFrame:
        """Return the rows appended after a retained version, merged only with each other."""
        added_parts: dict[str, list[str]] = {}
        for commit in self._kept_from(version)[1:]:
            for bucket in (
                bucket
                for bucket, bucket_parts in commit.parts.items()
                if commit.added in bucket_parts
            ):
                added_parts.setdefault(bucket, []).append(commit.added)
        return self._folded(added_parts)

    def add(self, rows: DataFrame, label: str, skip_empty: bool = False) -> None:
        """Append rows as a new version without rewriting existing data."""
        latest = self.latest()
        write_dir, buckets = self._write(rows, latest)
        if buckets or not skip_empty:
            updated_parts = {
                bucket: {**latest.parts.get(bucket, {}), write_dir: 0}
                for bucket in buckets
            }
            self._publish(
                Commit(
                    latest.version + 1,
                    label,
                    write_dir,
                    {**latest.parts, **updated_parts},
                )
            )

    def compact(self) -> None:
        """Compact the full tiers in each bucket. Buckets with nothing to compact are not read."""
        latest = self.latest()
        to_compact = {
            bucket: selected
            for bucket, bucket_parts in latest.parts.items()
            if (selected := _select_parts_to_compact(bucket_parts))
        }
        if to_compact:
            write_dir, buckets = self._write(self._folded(to_compact), latest)
            parts = dict(latest.parts)
            for bucket, selected in to_compact.items():
                remaining = {
                    name: tier
                    for name, tier in parts[bucket].items()
                    if name not in selected
                }
                compacted = (
                    {write_dir: max(selected.values()) + 1} if bucket in buckets else {}
                )
                parts[bucket] = remaining | compacted
            self._publish(Commit(latest.version + 1, latest.label, None, parts))

    def _touched(
        self, parts: Mapping[str, Mapping[str, int]], keys: DataFrame
    ) -> dict[str, Mapping[str, int]]:
        matched_buckets = (
            self._bucketed(keys).select(_BUCKET_COLUMN).distinct().collect()
        )
        return {
            str(bucket): parts.get(str(bucket), {}) for (bucket,) in matched_buckets
        }

    def _folded(
        self,
        parts: Mapping[str, Collection[str]],
        keys: DataFrame | None = None,
        spark: SparkSession | None = None,
    ) -> DataFrame:
        """Read the given parts, merging rows only in buckets with multiple parts."""
        spark = spark or self._spark

        def read_buckets(buckets: Iterable[str]) -> DataFrame:
            paths = [
                self._part_path(name, bucket)
                for bucket in buckets
                for name in parts[bucket]
            ]
            if not paths:
                return create_small_dataframe(spark, [], self._schema)
            df = spark.read.schema(self._schema).parquet(*paths)
            return (
                df if keys is None else skew_join(df, keys, keys.columns, "left_semi")
            )

        buckets_to_merge = {
            bucket
            for bucket, bucket_parts in parts.items()
            if self._fold and len(bucket_parts) > 1
        }
        passthrough_df = read_buckets(parts.keys() - buckets_to_merge)
        return (
            passthrough_df.unionByName(self._fold(read_buckets(buckets_to_merge)))
            if buckets_to_merge
            else passthrough_df
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        conformed_df = rows.to(StructType.fromDDL(self._schema))
        return conformed_df.selectExpr(
            "*", f"coalesce({self._bucket_by}, 0) AS {_BUCKET_COLUMN}"
        )

    def _write(self, rows: DataFrame, latest: Commit) -> tuple[str, list[str]]:
        """Write rows to a new directory and return its name and the buckets written."""
        self._files.require_setting(f"{self._folder}/_bucket_by", self._bucket_by)
        name = f"{latest.version + 1:010d}-{uuid4().hex[:8]}"
        path = f"{self._folder}/{name}"
        bucketed_df = self._bucketed(rows)
        # Splitting a large bucket across tasks requires AQE, which is unavailable in streaming.
        aqe_enabled = (
            rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        if aqe_enabled and self._bucket_by != SINGLE_BUCKET_EXPR:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET_COLUMN)
        bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(path)
        buckets = [
            entry.partition("=")[2] for entry in self._files.names(path) if "=" in entry
        ]
        if buckets:
            self._own_paths |= {
                path,
                *(self._part_path(name, bucket) for bucket in buckets),
            }
        else:
            self._files.remove(path)
        return name, buckets

    def _publish(self, commit: Commit) -> None:
        self._files.write_text(
            self._commit_path(commit.version), json.dumps(commit._asdict())
        )
        self._own_paths.add(self._commit_path(commit.version))
        self._files.update_hint(f"{self._folder}/_latest", str(commit.version))
        if commit.version > KEPT_VERSIONS:
            self._remove_own_leftovers(commit.version - KEPT_VERSIONS)

    def _remove_own_leftovers(self, expired_version: int) -> None:
        """Delete paths this writer created that only the newly expired version references."""

        def get_referenced_paths(version: int) -> set[str]:
            parts_by_bucket = self._commit(version).parts
            parts = [
                (name, bucket)
                for bucket, bucket_parts in parts_by_bucket.items()
                for name in bucket_parts
            ]
            write_dirs = (f"{self._folder}/{name}" for name, _ in parts)
            return {
                self._commit_path(version),
                *write_dirs,
                *(self._part_path(*part) for part in parts),
            }

        for path in (
            get_referenced_paths(expired_version)
            - get_referenced_paths(expired_version + 1)
        ) & self._own_paths:
            self._files.remove(path)
            self._own_paths.remove(path)

    def _kept_from(self, version: int) -> list[Commit]:
        latest_version = self.version()
        if version <= latest_version - KEPT_VERSIONS:
            raise VersionExpired(
                f"version {version} of {self._folder} is no longer kept"
            )
        return [
            self._commit(commit_version)
            for commit_version in range(version, latest_version + 1)
        ]

    def _commit(self, version: int) -> Commit:
        if version == 0:
            return Commit(0, None, None, {})
        return Commit(**json.loads(self._files.read_text(self._commit_path(version))))

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/_commits/{version:010d}"

    def _part_path(self, name: str, bucket: str) -> str:
        return f"{self._folder}/{name}/{_BUCKET_COLUMN}={bucket}"


def _select_parts_to_compact(parts: Mapping[str, int]) -> dict[str, int]:
    """Select the parts in tier 0 if it is full, plus each higher tier the compaction would fill."""
    selected: dict[str, int] = {}
    for tier in range(len(parts)):
        tier_parts = {name: tier for name in parts if parts[name] == tier}
        if len(tier_parts) + bool(selected) < PARTS_PER_TIER:
            break
        selected |= tier_parts
    return selected
