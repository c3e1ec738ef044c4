"""Five-minute revenue per borough, in a table written by both the stream and the backfill.

The table is an append-only ledger: revenue for a window and borough is the sum of its rows. The
stream appends increments. A backfill appends the deltas between its totals and the stored sums, so
it is idempotent. An existing table only needs the first four columns.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import filesystem, rules
from kerbflow.functions import times
from kerbflow.sinks.tables import Table, TableWriter
from kerbflow.workspace import materialize, materialize_with_metrics

KEY = ("borough", "window_start", "window_end")

_COLUMNS = """
    borough string, value double NOT NULL, window_start timestamp_ntz NOT NULL,
    window_end timestamp_ntz NOT NULL, recovered_value double, messages bigint
"""
_SUM_COLUMNS = ("value", "recovered_value", "messages")

# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-9
_INITIAL_READ_POSITION = -(2**62)


class _RevenueTable(Table):
    has_view = False
    optional_columns = ("recovered_value", "messages")

    def current_rows_sql(self) -> str:
        # Exclude boroughs that net to zero messages after a backfill reassigns them to another.
        return f"""SELECT * EXCEPT (messages) FROM ({super().current_rows_sql()})
                   WHERE messages IS DISTINCT FROM 0"""


def _table(path: str) -> Table:
    return _RevenueTable(
        path, _COLUMNS, KEY, "window_start", dict.fromkeys(_SUM_COLUMNS, "sum")
    )


class IncrementWriter:
    """Writes a stream's increments and records its read position in a marker file for backfills."""

    def __init__(self, spark: SparkSession, table: str):
        self._spark = spark
        self._writer = TableWriter(spark, _table(table))
        self._writer.files.undo_unfinished_merge()
        self._note, self._read_until = None, _read_until(spark, self._writer)
        self.note_progress(_INITIAL_READ_POSITION)

    def append(self, increments: DataFrame, commit_id: str) -> None:
        """Append per-window ``value`` and ``messages`` increments, once per ``commit_id``."""
        self._writer.write(
            increments.withColumn("recovered_value", F.lit(None)), commit_id
        )

    def note_progress(self, epoch_seconds: int) -> None:
        """Record that all messages published before ``epoch_seconds`` have been committed."""
        if self._read_until is None or epoch_seconds > self._read_until:
            marker_path = f"{self._writer.folder}/_read_until/{epoch_seconds}"
            filesystem.write_bytes(self._spark, marker_path, b"")
            if self._note:
                filesystem.remove(self._spark, self._note)
            self._note, self._read_until = marker_path, epoch_seconds


def replace_windows(
    totals: DataFrame,
    table: str,
    open_windows: bool = False,
    paused_at: datetime | None = None,
) -> None:
    """Append corrections so each window in ``totals`` sums to its totals, leaving others unchanged.

    Windows the stream can still update are skipped to avoid double-counting messages it has not
    read yet. Set ``open_windows`` if the stream will never run again, or ``paused_at`` if both the
    stream and ``totals`` cover exactly the messages published before that time.
    """
    spark, ledger = totals.sparkSession, _table(table)
    writer = TableWriter(spark, ledger)
    read_position = _read_until(spark, writer)
    if read_position is not None and paused_at is not None:
        if read_position > times.since_epoch(paused_at).total_seconds():
            raise ValueError(f"the stream of {table} has read beyond {paused_at}")
    elif read_position is not None and not open_windows:
        deadline = times.epoch_seconds(F.col("window_end")) + rules.REVENUE_LATENESS
        totals = totals.filter(deadline <= read_position)
    if filesystem.first_data_entry(spark, writer.folder):
        totals = _compute_corrections(totals, ledger, writer)
        if totals.isEmpty():
            return
    writer.write(totals)


def read_revenue(
    spark: SparkSession, table: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read revenue per borough and window, optionally limited to ``days`` (YYYY-MM-DD)."""
    return _table(table).read(spark, days)


def _read_until(spark: SparkSession, writer: TableWriter) -> int | None:
    return max(
        map(int, filesystem.list_data_files(spark, f"{writer.folder}/_read_until")),
        default=None,
    )


def _compute_corrections(
    totals: DataFrame, ledger: Table, writer: TableWriter
) -> DataFrame:
    spark = totals.sparkSession
    affected_days = F.collect_set(ledger.partition_of(F.col("window_start")))
    totals, metrics = materialize_with_metrics(
        totals.select(*KEY, *_SUM_COLUMNS), days=affected_days
    )
    existing = ledger.history(spark, metrics["days"])
    if writer.files.set_aside() or not _have_same_input_files(
        existing, ledger.history(spark, metrics["days"])
    ):
        raise RuntimeError(
            f"the stream is rearranging {ledger.path}; let it go on and try again"
        )

    existing = existing.join(totals, "window_start", "left_semi")
    entries = totals.union(
        existing.select(*KEY, *(-F.col(name) for name in _SUM_COLUMNS))
    )
    has_messages_col = "messages" in writer.column_names
    deltas = entries.groupBy(*KEY).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        (F.sum(F.abs("value")) + 1).alias("size"),
        F.count("*").alias("entries"),
    )
    count_differs = F.expr(
        "messages != 0" if has_messages_col else "entries = 1 AND messages > 0"
    )
    value_differs = F.abs("value") > _ROUNDING_TOLERANCE * F.col("size")
    return materialize(deltas.filter(count_differs | value_differs))


def _have_same_input_files(left: DataFrame, right: DataFrame) -> bool:
    return set(left.inputFiles()) == set(right.inputFiles())
