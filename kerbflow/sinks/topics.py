"""Publish UTF-8 messages to a Kafka topic, a folder or the console."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow import filesystem, kafka
from kerbflow.sinks.commits import FolderWriter
from kerbflow.sinks.tables import create_empty_df
from kerbflow.sources.warehouse import (
    BatchLimits,
    create_file_stream_reader,
    to_streaming_path,
)
from kerbflow.workspace import materialize

CONSOLE = "console:"

# Columns that identify and order segments: file splits or Kafka partitions, each read by one task.
SEGMENT_COLUMNS = ("sent_at", "origin", "part")

# Prefix that marks a line as JSON-encoded, as in RFC 7464.
_RECORD_SEPARATOR = "\x1e"


def publish(
    df: DataFrame,
    destination: str,
    commit_id: str | None = None,
    in_order: bool = False,
) -> None:
    """Publish the ``message`` column of every row.

    Folder output is text with one message per line, written idempotently per ``commit_id``. Sorting
    the files by name preserves row order. Messages that need escaping, such as those with line
    breaks, are written as U+001E followed by a single-element JSON array. With ``in_order``,
    streaming readers also receive the files in that order, regardless of batch size.

    Kafka messages are sent unchanged with at-least-once delivery, in row order if ``in_order`` is
    set. ``console:`` prints every message.
    """
    message = F.col("message")
    if topic := kafka.parse_address(destination):
        records = df.select(message.cast("binary").alias("value"))
        topic.send(topic.in_sending_order(records) if in_order else records)
    elif destination == CONSOLE:
        for row in materialize(df.select(message)).toLocalIterator():
            print(row.message)
    else:
        escaped = F.concat(F.lit(_RECORD_SEPARATOR), F.to_json(F.array(message)))
        line = F.when(message.rlike(r"[\r\n]|\A[\x1e﻿]"), escaped).otherwise(message)
        writer = FolderWriter(df.sparkSession, destination, "text")
        writer.append(df.select(line), commit_id, in_order)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the original messages published to a folder, or no rows if it does not exist."""
    if not filesystem.exists(spark, folder):
        return create_empty_df(spark, StructType.fromDDL("message string"))
    return spark.read.text(folder, recursiveFileLookup=True).select(
        _decode_message_line()
    )


def stream_published(
    spark: SparkSession, source: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream each ``message`` from a Kafka topic or folder, along with its ``SEGMENT_COLUMNS``.

    A segment is a file split or a topic partition. Message order is preserved within a segment.
    """
    if topic := kafka.parse_address(source):
        return to_segmented_messages(topic.subscribe(spark, limits.records_per_batch))
    lines = create_file_stream_reader(spark, limits).text(
        to_streaming_path(spark, source), recursiveFileLookup=True
    )
    return lines.select(
        F.unix_millis("_metadata.file_modification_time").alias("sent_at"),
        F.col("_metadata.file_path").alias("origin"),
        F.col("_metadata.file_block_start").alias("part"),
        _decode_message_line(),
    )


def to_segmented_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with segment columns.

    Kafka has no ordering across partitions, so segments are ordered by partition number.
    """
    return records.selectExpr(
        "0L AS sent_at",
        "topic AS origin",
        "bigint(partition) AS part",
        "coalesce(string(value), '') AS message",
    )


def _decode_message_line() -> Column:
    line = F.col("value")
    unescaped = F.from_json(F.substr(line, F.lit(2)), "array<string>")[0]
    return (
        F.when(line.startswith(_RECORD_SEPARATOR), unescaped)
        .otherwise(line)
        .alias("message")
    )
