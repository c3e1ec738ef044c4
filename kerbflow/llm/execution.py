"""Cluster execution helpers for code distribution, checkpointing and shuffle file cleanup."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import filesystem
from kerbflow.session import scoped_settings
from kerbflow.workspace import materialize_with_metrics, new_scratch_path

Batches = Iterator[pa.RecordBatch]

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_SHIPPED_CONTEXTS: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, unless it is a zip already shipped via ``--py-files``."""
    context = spark.sparkContext
    if context in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_scratch_path(spark, 'package')}.zip"
    filesystem.write_bytes(spark, zip_path, buffer.getvalue())
    context.addPyFile(filesystem.qualify_uri(spark, zip_path))
    _SHIPPED_CONTEXTS.add(context)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to executors, then apply ``function`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def step_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager forcing skew join optimization and post-query shuffle cleanup."""
    return scoped_settings(spark, _STEP_SETTINGS)


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` to shared storage, collect ``metrics`` and clean up its shuffle files."""
    with step_settings(df.sparkSession):
        return materialize_with_metrics(df, rows_stored=F.count("*"), **metrics)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and clean up its shuffle files."""
    return checkpoint_with_metrics(df)[0]
