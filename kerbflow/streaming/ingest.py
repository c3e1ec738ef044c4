"""Ingest raw messages and exports into typed tables and quarantine invalid records.

Loads run as streaming queries so the checkpoint tracks processed input. With ``drain``, they run
as scheduled incremental jobs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow import schemas
from kerbflow.operators.strict_json import ARRAY_SETTINGS
from kerbflow.sinks.tables import Table
from kerbflow.sources import exports, rides
from kerbflow.sources.status import OK
from kerbflow.sources.warehouse import table_path
from kerbflow.streaming import runtime
from kerbflow.streaming.runtime import Batch, StreamOptions
from kerbflow.workspace import new_scratch_path

# Files per core in each micro-batch when a load runs as a named query.
_FILES_PER_CORE = 4

# Each cached batch is read only twice, so compression is not worth the overhead.
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def message_tables(table: str, quarantine: str) -> tuple[Table, Table]:
    """Return the typed and quarantine tables for :func:`start_ride_message_load`."""
    common_ddl = (
        "message_id bigint, publish_time timestamp_ntz, ts timestamp_ntz, status string"
    )
    typed_table = Table(
        table, f"{common_ddl}, {schemas.METER_REPORT.toDDL()}", time="publish_time"
    )
    return typed_table, Table(
        quarantine, f"{common_ddl}, payload string", time="publish_time"
    )


def line_tables(table: str, quarantine: str) -> tuple[Table, Table]:
    """Return the typed and quarantine tables for :func:`start_trip_line_load`."""
    common_ddl = (
        "line_id bigint, file_name string, landed_at timestamp_ntz, status string"
    )
    typed_table = Table(
        table, f"{common_ddl}, {schemas.EXPORTED_TRIP.toDDL()}", time="landed_at"
    )
    return typed_table, Table(
        quarantine, f"{common_ddl}, line string", time="landed_at"
    )


def document_tables(table: str, quarantine: str) -> tuple[Table, Table]:
    """Return the typed and quarantine tables for :func:`start_trip_file_load`."""
    common_ddl = "file_name string, element_no int, status string"
    typed_table = Table(table, f"{common_ddl}, {schemas.EXPORTED_TRIP.toDDL()}")
    return typed_table, Table(quarantine, f"{common_ddl}, rejected_text string")


def _start_load(
    decoded: DataFrame, typed_table: Table, quarantine: Table, options: StreamOptions
) -> StreamingQuery:
    typed_writer, quarantine_writer = (
        runtime.open_table_writer(decoded.sparkSession, t)
        for t in (typed_table, quarantine)
    )

    def process_batch(batch: Batch) -> None:
        # Cache the batch so it is parsed only once for both writes.
        batch_df = batch.rows.persist()
        is_ok = F.col("status") == OK
        try:
            typed_writer.write(batch_df.filter(is_ok), batch.commit)
            quarantine_writer.write(batch_df.filter(~is_ok), batch.commit)
        finally:
            batch_df.unpersist()

    return runtime.start(
        decoded,
        process_batch,
        options,
        settings={**ARRAY_SETTINGS, **_UNCOMPRESSED_CACHE_SETTINGS},
    )


def _keep_text_if_rejected(decoded: DataFrame, text_col: str) -> DataFrame:
    return decoded.withColumn(text_col, F.when(F.col("status") != OK, F.col(text_col)))


def start_ride_message_load(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid taxi messages to a typed table and quarantine the rest with an error status."""
    messages = rides.stream_ride_messages(spark, source, options)
    decoded = rides.decode_reports(messages, *schemas.METER_REPORT.names)
    tables = message_tables(table, quarantine)
    return _start_load(_keep_text_if_rejected(decoded, "payload"), *tables, options)


def start_trip_line_load(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid JSON lines to a typed table; quarantine the rest with file name and status."""
    lines = exports.stream_trip_lines(spark, source, options)
    decoded = exports.decode_trip_lines(lines, *schemas.EXPORTED_TRIP.names)
    return _start_load(
        _keep_text_if_rejected(decoded, "line"),
        *line_tables(table, quarantine),
        options,
    )


def start_trip_file_load(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append valid trips from JSON array documents to a typed table and quarantine the rest.

    The quarantine holds unreadable documents, rejected elements and one row per empty document.
    """
    files = exports.stream_trip_files(spark, source, options)
    decoded = exports.decode_trip_files(files)
    return _start_load(decoded, *document_tables(table, quarantine), options)


def build_file_report(loaded_df: DataFrame) -> DataFrame:
    """Summarize load results per file from the combined typed and quarantined rows."""
    status = F.col("status")
    return loaded_df.groupBy("file_name").agg(
        F.bool_and(status != "unreadable").alias("readable"),
        F.count_if(status == OK).alias("trips"),
        F.count_if(status == "bad_element").alias("rejected"),
        F.min("starttime").alias("first_start"),
        F.max("starttime").alias("last_start"),
    )


def _run_load_once(
    spark: SparkSession,
    source: str,
    start_load: Callable[..., StreamingQuery],
    table_factory: Callable[[str, str], tuple[Table, Table]],
) -> DataFrame:
    """Load all available input and return the union of the typed and quarantine tables."""
    scratch_dir = new_scratch_path(spark, "load")
    paths = f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    files_per_batch = spark.sparkContext.defaultParallelism * _FILES_PER_CORE
    options = StreamOptions(
        f"{scratch_dir}/checkpoint", drain=True, files_per_batch=files_per_batch
    )
    start_load(spark, source, *paths, options).awaitTermination()
    typed_table, quarantine = table_factory(*paths)
    return typed_table.read(spark).unionByName(
        quarantine.read(spark), allowMissingColumns=True
    )


def ingest_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest taxi messages and return each with its status and, if valid, its typed fields."""
    source = table_path(data_dir, "ride_messages")
    return _run_load_once(spark, source, start_ride_message_load, message_tables).drop(
        "payload"
    )


def ingest_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exported lines and return each with its status and, if valid, its typed fields."""
    source = table_path(data_dir, "trip_lines")
    loaded_df = _run_load_once(spark, source, start_trip_line_load, line_tables)
    return loaded_df.drop("file_name", "landed_at", "line")


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest downloaded documents and return each file's readability and load statistics."""
    source = table_path(data_dir, "trip_files")
    return build_file_report(
        _run_load_once(spark, source, start_trip_file_load, document_tables)
    )
