"""Kafka topics, addressed as ``kafka://HOST:PORT[,HOST:PORT]/TOPIC[?partitions=N]``.

Reading or writing a topic requires Spark's Kafka connector on the classpath.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.workspace import materialize

_SCHEME = "kafka://"
_ADDRESS = re.compile(r"([^/]+)/([^?]+)(?:\?partitions=([1-9]\d*))?")
_OFFSET_BITS = 48


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, its brokers, and the number of ``partitions`` used for ordered writes."""

    servers: str
    name: str
    partitions: int = 1

    def source_options(self, records_per_batch: int | None) -> dict[str, str]:
        """Return options for reading from the earliest offset, with an optional batch limit."""
        limit = (
            {"maxOffsetsPerTrigger": str(records_per_batch)}
            if records_per_batch
            else {}
        )
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {"kafka.bootstrap.servers": self.servers, **options, **limit}

    def subscribe(
        self, spark: SparkSession, records_per_batch: int | None
    ) -> DataFrame:
        """Read the topic as a streaming DataFrame, including record headers."""
        return spark.readStream.format("kafka").load(
            **self.source_options(records_per_batch)
        )

    def in_sending_order(self, df: DataFrame) -> DataFrame:
        """Assign ``partition`` round-robin, so one task writes each Kafka partition in order."""
        indexed = materialize(df.withColumn("place", F.monotonically_increasing_id()))
        assigned = indexed.withColumn(
            "partition", (F.col("place") % self.partitions).cast("int")
        )
        repartitioned = assigned.repartitionById(self.partitions, "partition")
        return repartitioned.sortWithinPartitions("place").drop("place")

    def send(self, df: DataFrame) -> None:
        """Write ``value`` with at-least-once delivery. Producer retries preserve per-task order."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.enable.idempotence": "true",
        }
        df.write.format("kafka").options(**options).save(topic=self.name)


def parse_address(address: str) -> KafkaTopic | None:
    """Parse a ``kafka://`` address into a topic, or return None for non-Kafka addresses."""
    if not address.startswith(_SCHEME):
        return None
    if not (match := _ADDRESS.fullmatch(address.removeprefix(_SCHEME))):
        raise ValueError(f"expected {_SCHEME}HOST:PORT/TOPIC, got {address!r}")
    return KafkaTopic(match[1], match[2], int(match[3] or 1))


def record_id() -> Column:
    """Pack a record's partition and offset into an ID that is unique within its topic."""
    return F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS) + F.col(
        "offset"
    )
