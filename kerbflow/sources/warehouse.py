"""Read stored tables with a declared schema.

A *source* is the path of a Parquet file or folder, ``table:NAME`` for a table in any catalog
available to the session, or ``sql:QUERY`` for the result of a query. A *dataset folder* holds one
``NAME.parquet`` per table.
"""

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from kerbflow import filesystem, schemas
from kerbflow.functions.times import from_instant

_TABLE, _SQL = "table:", "sql:"


@dataclass(frozen=True, kw_only=True)
class BatchLimits:
    """Input limits for each micro-batch. Any remaining backlog is deferred to later batches.

    Attributes:
        files_per_batch: Maximum files read from a folder per batch; 0 for no limit.
        records_per_batch: Maximum records read from a topic per batch; 0 for no limit.
        file_memory_days: Spark's ``maxFileAge`` in days, relative to the newest file. Older files
            are neither tracked nor read. The default is large enough that no file is skipped, even
            one copied in with its original modification time.
    """

    files_per_batch: int = 1_000
    records_per_batch: int = 10_000_000
    file_memory_days: int = 36_500


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def catalog_name(location: str) -> str | None:
    """Return the NAME in ``table:NAME``, or None for any other location."""
    return location.removeprefix(_TABLE) if location.startswith(_TABLE) else None


def is_table(source: str) -> bool:
    """Return whether ``source`` is a catalog table, query or Parquet path rather than raw files."""
    return source.startswith((_TABLE, _SQL)) or source.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, source: str, schema: StructType) -> DataFrame:
    """Read a source with the columns and types declared in ``schema``."""
    if name := catalog_name(source):
        return _conform(spark.table(name), schema)
    if source.startswith(_SQL):
        return _conform(spark.sql(source.removeprefix(_SQL)), schema)
    return spark.read.schema(schema).parquet(source).select(*schema.names)


def repartition_small_scan(
    df: DataFrame, up_to_splits_per_core: float = 0.5
) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    The shuffle is worthwhile before parsing JSON from a few gzip files or row groups. Larger scans
    are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    has_few_splits = df.rdd.getNumPartitions() <= num_cores * up_to_splits_per_core
    return df.repartition(num_cores) if has_few_splits else df


def stream_table(
    spark: SparkSession, source: str, schema: StructType, limits: BatchLimits
) -> DataFrame:
    """Stream the rows of a source, oldest file first, including files that are added later."""
    reader = create_file_stream_reader(spark, limits)
    if name := catalog_name(source):
        return _conform(reader.table(name), schema)
    df = reader.schema(schema).parquet(
        to_streaming_path(spark, source), recursiveFileLookup=True
    )
    return df.select(*schema.names)


def create_file_stream_reader(
    spark: SparkSession, limits: BatchLimits
) -> DataStreamReader:
    """Create a file stream reader with the given file age and batch size limits."""
    reader = spark.readStream.option("maxFileAge", f"{limits.file_memory_days}d")
    options = (
        {"maxFilesPerTrigger": limits.files_per_batch} if limits.files_per_batch else {}
    )
    return reader.options(**options)


def to_streaming_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only folders and globs."""
    if not filesystem.is_file(spark, path):
        return path
    folder, name = posixpath.split(path)
    return posixpath.join(
        folder, "{" + re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) + "}"
    )


def bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city system's trips from a dataset folder."""
    return read_table(spark, table_path(data_dir, "bike_trips"), schemas.BIKE_TRIPS)


def town_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the town system's trips from a dataset folder."""
    return read_table(spark, table_path(data_dir, "town_trips"), schemas.TOWN_TRIPS)


def bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city system's stations from a dataset folder."""
    return read_table(
        spark, table_path(data_dir, "bike_stations"), schemas.BIKE_STATIONS
    )


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived taxi messages from a dataset folder."""
    return repartition_small_scan(
        read_table(spark, table_path(data_dir, "ride_messages"), schemas.RIDE_MESSAGES)
    )


def _conform(df: DataFrame, schema: StructType) -> DataFrame:
    def cast_column(source_field: StructField, target_field: StructField) -> Column:
        column = F.col(target_field.name)
        if (source_field.dataType, target_field.dataType) == (
            TimestampType(),
            TimestampNTZType(),
        ):
            column = from_instant(column)
        return column.cast(target_field.dataType).alias(target_field.name)

    return df.select(*map(cast_column, df.select(*schema.names).schema, schema))
