"""SparkSession setup for the CLI. The jobs themselves accept any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which hides skew from
    # adaptive query execution (AQE) unless skewed block sizes are recorded accurately.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # One batch generates more classes than the default cache size of 100, evicting ones it reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by each active context's override.
_CONF_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_CONF_LOCK = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    conf = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config. Contexts in different threads may exit in any order."""
    context_token = object()

    def apply_latest(key: str) -> None:
        *previous_values, value = _CONF_OVERRIDES[spark, key].values()
        if not previous_values:
            del _CONF_OVERRIDES[spark, key]
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    with _CONF_LOCK:
        for key, value in settings.items():
            _CONF_OVERRIDES.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                context_token
            ] = value
            apply_latest(key)
    try:
        yield
    finally:
        with _CONF_LOCK:
            for key in settings:
                del _CONF_OVERRIDES[spark, key][context_token]
                apply_latest(key)
