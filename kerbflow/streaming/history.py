"""State persisted across micro-batches, for steps that need window functions or as-of joins.

Structured Streaming supports neither. Storing earlier aggregates in a table lets such a step run as
a regular batch query over the days and keys in each micro-batch, with the usual partial aggregation
and skew handling for hot keys.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import filesystem
from kerbflow.functions.times import seconds
from kerbflow.sinks.tables import Table
from kerbflow.streaming.runtime import Batch, StreamOptions, open_table_writer
from kerbflow.workspace import materialize_with_metrics


class HistoryTable:
    """Partial aggregates in a job's checkpoint folder, partitioned by the day of ``key[0]``."""

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions,
        columns: str,
        key: tuple[str, ...],
        totals: Mapping[str, str],
    ):
        folder = f"{options.checkpoint}/history"
        totals = {**totals, "batch": "max"}
        self._table = Table(folder, f"{columns}, batch bigint", key, key[0], totals)
        self._writer = open_table_writer(spark, self._table)

    def before(self, batch: Batch, days: Collection[str] | None = None) -> DataFrame:
        """Read the rows written by earlier batches. The caller must still aggregate them by key."""
        stored_df = self._table.history(batch.rows.sparkSession, days)
        return stored_df.filter(F.col("batch") < batch.number).drop("batch")

    def extend(
        self,
        batch: Batch,
        df: DataFrame,
        join_keys: Sequence[str],
        within_seconds: int = 0,
    ) -> DataFrame:
        """Store ``df`` and return its rows, flagged ``is_new``, along with matching history rows.

        History rows are matched to new rows on ``join_keys``. The result includes every match at
        most ``within_seconds`` from a new row, and may include others.
        """
        time_col = F.col(self._table.time)
        tolerance = seconds(within_seconds)
        days = F.sequence(
            F.to_date(time_col - tolerance), F.to_date(time_col + tolerance)
        ).cast("array<string>")
        new_df, metrics = materialize_with_metrics(
            df,
            days=F.array_distinct(F.flatten(F.collect_set(days))),
            first=F.min(time_col - tolerance).cast("string"),
            last=F.max(time_col + tolerance).cast("string"),
        )
        self._writer.write(
            new_df.withColumn("batch", F.lit(batch.number)), batch.commit
        )
        start, end = (
            F.lit(metrics[bound]).cast("timestamp_ntz") for bound in ("first", "last")
        )
        history_df = self.before(batch, metrics["days"]).filter(
            time_col.between(start, end)
        )
        matched_df = history_df.join(new_df, list(join_keys), "left_semi").withColumn(
            "is_new", F.lit(False)
        )
        return new_df.withColumn("is_new", F.lit(True)).unionByName(
            matched_df, allowMissingColumns=True
        )


class ProgressTracker:
    """Tracks a high-water mark across batches, encoded in file names in the checkpoint folder.

    A batch retried after a failure sees the same values as on its first attempt.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._folder = f"{checkpoint}/progress"
        markers = (
            name.split("_") for name in filesystem.list_data_files(spark, self._folder)
        )
        self._reached = {int(batch_id): int(value) for batch_id, value in markers}
        self._own_notes: list[int] = []

    def latest(self) -> int | None:
        """Return the latest high-water mark, or None if none has been recorded."""
        return max(self._reached.values(), default=None)

    def before(self, batch: Batch) -> int | None:
        """Return the high-water mark before ``batch``, or None if no earlier batch recorded one."""
        previous = (
            value
            for batch_id, value in self._reached.items()
            if batch_id < batch.number
        )
        return max(previous, default=None)

    def advance(self, batch: Batch, value: int) -> int:
        """Raise the high-water mark to at least ``value``, once per batch, and return it."""
        if batch.number not in self._reached:
            self._reached[batch.number] = max([value, *self._reached.values()])
            filesystem.write_bytes(self._spark, self._note(batch.number), b"")
            self._own_notes.append(batch.number)
            if len(self._own_notes) > 2:
                expired_batch_id = self._own_notes.pop(0)
                filesystem.remove(self._spark, self._note(expired_batch_id))
                del self._reached[expired_batch_id]
        return self._reached[batch.number]

    def _note(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id}_{self._reached[batch_id]}"
