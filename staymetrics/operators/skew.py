"""Key salting for joins and windows over skewed data.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which an aggregated lookup does not, and it never splits a window. Hot keys are therefore counted
first and spread across *salt buckets*; the other side is replicated to each bucket of those keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staymetrics.functions.text import quoted
from staymetrics.operators.frames import union_by_name
from staymetrics.sources.scratch import materialize

SALT_COLUMN = "_lane"

# Keys with fewer rows are not worth salting.
MIN_LANE_ROWS = 2_000

# Maximum number of keys to salt. This bounds the broadcast size, and no salt bucket or unsalted
# key holds more than about 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 8_192

# Approximate ratio of in-memory size to the planner's estimate, which is based on compressed files.
DECOMPRESSION_FACTOR = 10


@dataclass(frozen=True)
class SaltPlan:
    """The number of salt buckets for each hot key. All other keys have one bucket.

    ``keys`` maps key columns to their types, which must match on both sides because keys are
    identified by hash. A hash collision only gives both keys the same number of buckets.
    """

    keys: Mapping[str, str]
    hot: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> SaltPlan:
        """Allocate salt buckets to the most frequent keys in proportion to their row counts."""
        bucket_size_sql = f"greatest(sum(count) / {MAX_HOT_KEYS}, {MIN_LANE_ROWS})"
        hot_keys = (
            rows.groupBy(F.xxhash64(*keys).alias("_key"))
            .count()
            .filter(f"count > {MIN_LANE_ROWS}")
            .orderBy(F.desc("count"), "_key")
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                "collect_list(struct(_key, count)) AS counts",
                f"{bucket_size_sql} AS lane_rows",
            )
            .selectExpr("inline(counts)", "lane_rows")
            .selectExpr("_key", "int(ceil(count / lane_rows)) AS _lanes")
        )
        return cls(_key_types(rows, keys), hot_keys)

    def stored(self) -> SaltPlan:
        """Return a materialized copy of the plan so that queries can reuse it without recounting."""
        return SaltPlan(self.keys, materialize(self.hot))

    def deal(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Assign each row to one of its key's salt buckets, hashing the ``by`` column if given.

        Otherwise hash all columns and the partition id, so exact duplicates are spread out too.
        Unlike a random salt, this is independent of row order, so task retries are deterministic.
        """
        hash_sql = f"hash({by or ', '.join(['spark_partition_id()', *map(quoted, rows.columns)])})"
        return self._with_lane(rows, f"coalesce(pmod({hash_sql}, _lanes), 0)")

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every salt bucket of its key."""
        return self._with_lane(rows, "explode(sequence(0, coalesce(_lanes, 1) - 1))")

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        by: str | None = None,
    ) -> DataFrame:
        """Join the salted ``rows`` to the replicated ``lookup`` on the keys and the salt."""
        return (
            self.deal(rows, by)
            .join(self.copy(lookup), [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the DataFrame into rows with hot keys and all remaining rows."""
        flagged = self._with_lane(rows, "_lanes IS NOT NULL")
        return flagged.filter(SALT_COLUMN).drop(SALT_COLUMN), flagged.filter(
            f"NOT {SALT_COLUMN}"
        ).drop(SALT_COLUMN)

    def _with_lane(self, rows: DataFrame, salt_sql: str) -> DataFrame:
        _require_key_types(rows, self.keys)
        join_condition = F.expr(f"xxhash64({', '.join(self.keys)}) = _key")
        joined = rows.join(F.broadcast(self.hot), join_condition, "left")
        return joined.selectExpr(
            "* EXCEPT (_key, _lanes)", f"{salt_sql} AS {SALT_COLUMN}"
        )


def _key_types(rows: DataFrame, keys: Iterable[str]) -> dict[str, str]:
    types = dict(rows.dtypes)
    return {key: types[key] for key in keys}


def _require_key_types(rows: DataFrame, keys: Mapping[str, str]) -> None:
    if _key_types(rows, keys) != keys:
        raise TypeError(f"keys must be {keys}, not {_key_types(rows, keys)}")


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``rows``. Supports inner, left, left_semi and left_anti.

    A lookup within the session's broadcast threshold is broadcast to avoid shuffling ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the unmatched rows of the lookup")
    keys = [on] if isinstance(on, str) else list(on)
    _require_key_types(lookup, _key_types(rows, keys))
    if _fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    return SaltPlan.of(rows, *keys).join(rows, lookup, how)


def _fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows, once unpacked, are within ``autoBroadcastJoinThreshold``.

    Repeated values compress without limit, so rows that look small enough are also measured.
    """
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimated_bytes * DECOMPRESSION_FACTOR > threshold:
        return False
    row_bytes_sql = f"{8 * len(rows.columns)} + octet_length(string(struct(*)))"
    return rows.selectExpr(f"coalesce(sum({row_bytes_sql}), 0) <= {threshold}").first()[
        0
    ]


def add_window_measures(
    rows: DataFrame,
    daily_df: DataFrame,
    lanes: SaltPlan,
    day: str,
    measures_fn: Callable[[WindowSpec], Mapping[str, Column]],
    days_back: int | None = None,
) -> DataFrame:
    """Add window measures over ``daily_df`` for each row's key, up to and including the row's day.

    This acts as an as-of or trailing range join, but unions both sides into one sorted timeline
    instead of generating row pairs. ``daily_df`` has at most one row per key and day, so it is cheap
    to replicate. ``measures_fn`` receives the window, which looks back ``days_back`` days
    (unbounded by default).
    """
    start = Window.unboundedPreceding if days_back is None else -days_back
    window = (
        Window.partitionBy(*lanes.keys, SALT_COLUMN)
        .orderBy(F.unix_date(day))
        .rangeBetween(start, 0)
    )
    measure_cols = [value.alias(name) for name, value in measures_fn(window).items()]
    timeline = union_by_name(
        [lanes.deal(rows).withColumn("_asked", F.lit(True)), lanes.copy(daily_df)]
    )
    return (
        timeline.select(*rows.columns, *measure_cols, "_asked")
        .filter("_asked")
        .drop("_asked")
    )
