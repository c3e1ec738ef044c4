"""Shared streaming runtime: job options and idempotent micro-batch commits."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from kerbflow.session import scoped_settings
from kerbflow.sinks.tables import Table, TableWriter
from kerbflow.sources.warehouse import BatchLimits

log = logging.getLogger(__name__)

EARLY_RESULT_SECONDS = 5

# A no-data micro-batch can close a window, but otherwise produces no output.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


@dataclass(frozen=True)
class StreamOptions(BatchLimits):
    """Runtime options for a streaming job, in addition to the inherited batch size limits.

    Attributes:
        checkpoint: Shared checkpoint directory. The job resumes from any progress stored there.
        drain: Stop after processing the current backlog instead of waiting for new data.
        trigger_seconds: Overrides the job's default trigger interval.
        partitions: Overrides the session's number of shuffle and state partitions. The
            number of state partitions is fixed by a checkpoint's first run.
        disorder_seconds: How far out of arrival order the source may be, e.g. across topic
            partitions. Backfills wait this much longer to take a window over from the revenue stream.
    """

    checkpoint: str
    drain: bool = False
    trigger_seconds: int | None = None
    partitions: int | None = None
    disorder_seconds: int = 60


@dataclass(frozen=True)
class Batch:
    """A micro-batch. Its ``commit`` ID stays the same when it is retried after a failure."""

    rows: DataFrame
    number: int
    commit: str


def start(
    stream: DataFrame,
    handle: Callable[[Batch], None],
    options: StreamOptions,
    mode: str = "append",
    every_seconds: int = EARLY_RESULT_SECONDS,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` for each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a commit ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(Batch(batch_df, batch_id, f"{query_id}-{batch_id:010d}"))

    writer = stream.writeStream.foreachBatch(process_batch).outputMode(mode)
    if options.drain:
        writer = writer.trigger(availableNow=True)
    else:
        interval = (
            every_seconds
            if options.trigger_seconds is None
            else options.trigger_seconds
        )
        writer = writer.trigger(processingTime=f"{interval} seconds")
    job_settings = dict(_NO_EMPTY_BATCHES) if mode == "update" else {}
    if options.partitions:
        job_settings["spark.sql.shuffle.partitions"] = str(options.partitions)
    # A query clones the session on start, so it keeps these settings after the scope exits.
    with scoped_settings(stream.sparkSession, {**job_settings, **(settings or {})}):
        return writer.start(checkpointLocation=options.checkpoint)


class _LateRowListener(StreamingQueryListener):
    def __init__(self, spark: SparkSession, query: StreamingQuery):
        self._streams = spark.streams
        self._run = query.runId

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        has_late_rows = any(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
        if has_late_rows and str(progress.runId) == self._run:
            log.warning(
                "Batch %d had rows of closed windows; they are left out",
                progress.batchId,
            )

    def onQueryTerminated(self, event) -> None:
        if str(event.runId) == self._run:
            self._streams.removeListener(self)


def attach_late_row_listener(
    spark: SparkSession, query: StreamingQuery
) -> StreamingQuery:
    """Log a warning for each batch of a running query in which the watermark drops late rows."""
    spark.streams.addListener(_LateRowListener(spark, query))
    return query


def open_table_writer(spark: SparkSession, table: Table) -> TableWriter:
    """Open a writer and roll back any unfinished merge. Only one stream may write to the table."""
    writer = TableWriter(spark, table)
    writer.files.undo_unfinished_merge()
    return writer


def start_upsert_stream(
    totals: DataFrame, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming aggregation that upserts the totals updated by each batch."""
    writer = open_table_writer(totals.sparkSession, table)
    return start(
        totals, lambda batch: writer.write(batch.rows, batch.commit), options, "update"
    )


def start_incremental_aggregation(
    stream: DataFrame,
    total: Callable[[DataFrame], DataFrame],
    table: Table,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that aggregates each batch with ``total`` and adds it to the table's totals.

    It is stateless and has no watermark, so rows count however far their file or partition lags.
    """
    writer = open_table_writer(stream.sparkSession, table)
    return start(
        stream, lambda batch: writer.write(total(batch.rows), batch.commit), options
    )
