"""Replay an archived table through a streaming job in arrival order."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import filesystem, schemas
from kerbflow.functions import times
from kerbflow.sources.warehouse import read_table, table_path
from kerbflow.streaming.runtime import StreamOptions
from kerbflow.workspace import new_scratch_path

MIN_BATCHES_SETTING = "spark.kerbflow.leastReplayBatches"
DEFAULT_MIN_BATCHES = 2

_ROWS_PER_BATCH = 100_000_000
_TICK_SECONDS = 10
_FILES_PER_CORE = 4


class Replay:
    """A staged copy of an archive, split by ``arrival_col`` into batches of roughly equal size.

    Batch boundaries fall on multiples of ten seconds and depend only on the data, not on the file
    layout or cluster. Start a query on ``source`` with ``options`` and pass it to :meth:`feed`. With
    ``pause_at``, the first call replays rows that arrived strictly earlier, and a second the rest.
    """

    def __init__(
        self,
        archive: DataFrame,
        arrival_col: str,
        least_batches: int | None = None,
        pause_at: datetime | None = None,
    ):
        self._spark = archive.sparkSession
        configured_min = int(
            self._spark.conf.get(MIN_BATCHES_SETTING, str(DEFAULT_MIN_BATCHES))
        )
        boundaries = _compute_batch_boundaries(
            archive, _to_tick(F.col(arrival_col)), least_batches or configured_min
        )
        batch_id = _assign_batch(F.col(arrival_col), boundaries)
        num_batches = len(boundaries) + 1
        self._legs = [range(num_batches)]
        if pause_at is not None:
            pause_time = times.time_literal(pause_at)
            batch_id = batch_id + F.when(F.col(arrival_col) >= pause_time, 1).otherwise(
                0
            )
            num_batches = num_batches + 1
            resume_batch_id = (
                self._spark.range(1)
                .select(_assign_batch(pause_time, boundaries))
                .first()[0]
                + 1
            )
            self._legs = [range(resume_batch_id), range(resume_batch_id, num_batches)]

        num_cores = self._spark.sparkContext.defaultParallelism
        num_partitions = archive.rdd.getNumPartitions()
        num_files = min(
            max(num_partitions // num_batches, num_cores // 2, 1),
            num_cores * _FILES_PER_CORE,
        )
        self._copy = new_scratch_path(self._spark, "replay")
        self.source = f"{self._copy}/arrived/*.parquet"
        checkpoint = new_scratch_path(self._spark, "checkpoint")
        self.options = StreamOptions(
            checkpoint,
            trigger_seconds=0,
            partitions=num_files,
            disorder_seconds=0,
            files_per_batch=0,
        )

        # Salt the hash with the input partition ID so that identical rows still spread across files.
        file_index = F.pmod(
            F.hash(arrival_col, F.spark_partition_id()), F.lit(num_files)
        )
        partitioned = archive.withColumn("batch", batch_id).withColumn(
            "task", F.col("batch") * num_files + file_index
        )
        partitioned = partitioned.repartitionById(num_batches * num_files, "task").drop(
            "task"
        )
        partitioned.write.parquet(self._copy, partitionBy="batch")
        filesystem.make_folder(self._spark, f"{self._copy}/arrived")

    def feed(self, query: StreamingQuery) -> None:
        """Replay batches in order and stop the query. Delete the staged copy after the final batch."""
        try:
            for batch_id in self._legs.pop(0):
                staged_path = f"{self._copy}/batch={batch_id}"
                if filesystem.exists(self._spark, staged_path):
                    arrived_path = f"{self._copy}/arrived/{batch_id}.parquet"
                    filesystem.rename(self._spark, staged_path, arrived_path)
                    # Wait twice: a trigger that started before the rename could end the first wait.
                    query.processAllAvailable()
                    query.processAllAvailable()
            if not query.isActive:
                raise query.exception() or RuntimeError(
                    "the job was stopped during the replay"
                )
        finally:
            query.stop()
        if not self._legs:
            filesystem.remove(self._spark, self._copy)


def _to_tick(timestamp: Column) -> Column:
    return F.floor(times.epoch_seconds(timestamp) / _TICK_SECONDS).cast("bigint")


def _assign_batch(timestamp: Column, boundaries: list[int]) -> Column:
    return F.size(
        F.filter(
            F.lit(boundaries).cast("array<bigint>"),
            lambda boundary: boundary <= _to_tick(timestamp),
        )
    )


def _compute_batch_boundaries(
    archive: DataFrame, tick: Column, least_batches: int
) -> list[int]:
    """Return the start tick of each batch after the first. The window input is one row per tick."""
    tick_counts = archive.groupBy(tick.alias("tick")).count().dropna()
    total_rows = F.sum("count").over(Window.partitionBy())
    preceding_rows = F.sum("count").over(Window.orderBy("tick")) - F.col("count")
    num_batches = F.greatest(F.ceil(total_rows / _ROWS_PER_BATCH), F.lit(least_batches))
    batched_ticks = tick_counts.withColumn(
        "batch", F.floor(preceding_rows * num_batches / total_rows)
    )
    batch_starts = batched_ticks.groupBy("batch").min("tick")
    return sorted(start_tick for _, start_tick in batch_starts.collect())[1:]


def replay_rides(
    spark: SparkSession, data_dir: str, pause_at: datetime | None = None
) -> Replay:
    """Create a replay of a dataset's taxi messages, ordered by publish time."""
    messages = read_table(
        spark, table_path(data_dir, "ride_messages"), schemas.RIDE_MESSAGES
    )
    return Replay(messages, "publish_time", pause_at=pause_at)


def replay_trip_lines(spark: SparkSession, data_dir: str) -> Replay:
    """Create a replay of a dataset's exported trip lines, ordered by file landing time."""
    lines = read_table(spark, table_path(data_dir, "trip_lines"), schemas.TRIP_LINES)
    return Replay(lines, "landed_at")
