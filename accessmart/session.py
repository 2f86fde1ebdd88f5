"""Spark session helpers for the CLI and tests. The library works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Consecutive loads reuse the same generated code, and a single load overflows the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session; master and resources come from `settings` or from `spark-submit`."""
    builder = SparkSession.builder.appName("accessmart")
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def current_session() -> SparkSession:
    """Return the active session with its settings unchanged, or create one if none is active."""
    return SparkSession.getActiveSession() or build_session()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
