"""Session and cache setup for iterative graph algorithms."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.workspace import materialize_with_metrics

LINKS_PER_TASK_SETTING = "spark.kerbflow.linksPerTask"
DEFAULT_LINKS_PER_TASK = 20_000


@contextmanager
def iterating_over(links: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``links`` partitioned by ``key`` and cached, with shuffles sized to the link count.

    A graph is far smaller than the trip data it is aggregated from, which the session's shuffle
    partitions are tuned for. With the size known, adaptive query execution would only add a job to
    every iteration. The cache is backed by a checkpoint, so losing an executor never triggers
    recomputation from the trip data.

    These settings are applied in an isolated session, so the caller's other queries are unaffected.
    Use :func:`rebind_to_session` to return results to the caller's session.
    """
    spark = links.sparkSession
    links, metrics = materialize_with_metrics(links, links=F.count("*"))
    links_per_task = int(
        spark.conf.get(LINKS_PER_TASK_SETTING, str(DEFAULT_LINKS_PER_TASK))
    )
    # With a single partition, Spark would reshuffle the links for every join.
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(math.ceil(metrics["links"] / links_per_task), 2)
        ),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    isolated_session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if isolated_session.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    cached = rebind_to_session(isolated_session, links).repartition(key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session in the same Spark application."""
    view_name = f"kerbflow_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
