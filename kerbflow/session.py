"""Spark session defaults. These only affect performance; job results do not depend on them."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Sketches are grouped by day or station; the default of 128 keys forces sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str = "kerbflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library defaults. ``master`` defaults to spark-submit's."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName(app_name).config(map=merged_settings)
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit.

    A lock prevents one thread from starting a stream with, or restoring, another thread's settings.
    """
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
