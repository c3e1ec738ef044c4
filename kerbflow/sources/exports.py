"""Readers and decoders for JSON trip exports: line-delimited files and JSON array documents.

A source is a text file, a folder of text files, or a table that archives the raw text (see
:func:`kerbflow.sources.warehouse.is_table`).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import kafka, schemas
from kerbflow.functions.times import from_instant, iso_time_sql
from kerbflow.operators.strict_json import (
    decode_array,
    decode_object,
    element_fields,
    pluck_from_array,
)
from kerbflow.sources import warehouse
from kerbflow.sources.status import IS_OK, with_validation_status, filter_valid_rows
from kerbflow.sources.warehouse import BatchLimits

LINE_ERROR_STATUSES = ("bad_json", "bad_start")
DOCUMENT_ERROR_STATUSES = ("unreadable", "bad_element")

_LINE_STATUS = """
    CASE WHEN NOT is_object THEN 'bad_json' WHEN starttime IS NULL THEN 'bad_start' ELSE 'ok' END
"""

_ELEMENT_STATUS = """
    CASE WHEN unreadable THEN 'unreadable'
         WHEN element_no IS NULL THEN 'empty'
         WHEN starttime IS NULL THEN 'bad_element'
         ELSE 'ok' END
"""


def read_trip_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per line.

    For text files, ``landed_at`` is the file modification time and ``line_id`` is null.
    """
    if warehouse.is_table(source):
        return warehouse.repartition_small_scan(
            warehouse.read_table(spark, source, schemas.TRIP_LINES)
        )
    return warehouse.repartition_small_scan(
        _as_lines(spark.read.text(source, recursiveFileLookup=True))
    )


def stream_trip_lines(
    spark: SparkSession, source: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream lines from new files or Kafka records, with the schema of :func:`read_trip_lines`."""
    if topic := kafka.parse_address(source):
        return topic.subscribe(spark, limits.records_per_batch).select(
            kafka.record_id().alias("line_id"),
            F.col("topic").alias("file_name"),
            from_instant(F.col("timestamp")).alias("landed_at"),
            F.coalesce(F.col("value").cast("string"), F.lit("")).alias("line"),
        )
    if warehouse.is_table(source):
        return warehouse.stream_table(spark, source, schemas.TRIP_LINES, limits)
    reader = warehouse.create_file_stream_reader(spark, limits)
    return _as_lines(
        reader.text(
            warehouse.to_streaming_path(spark, source), recursiveFileLookup=True
        )
    )


def read_trip_files(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per document, containing its full text."""
    if warehouse.is_table(source):
        # A few documents make a large row group, so most splits of a small table are empty.
        documents = warehouse.read_table(spark, source, schemas.TRIP_FILES)
        return warehouse.repartition_small_scan(documents, up_to_splits_per_core=1)
    return _as_documents(
        spark.read.text(source, wholetext=True, recursiveFileLookup=True)
    )


def stream_trip_files(
    spark: SparkSession, source: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream new documents, with the schema of :func:`read_trip_files`."""
    if warehouse.is_table(source):
        return warehouse.stream_table(spark, source, schemas.TRIP_FILES, limits)
    reader = warehouse.create_file_stream_reader(spark, limits)
    path = warehouse.to_streaming_path(spark, source)
    return _as_documents(reader.text(path, wholetext=True, recursiveFileLookup=True))


def _as_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        from_instant(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("line"),
    )


def _as_documents(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content")
    )


def decode_trip_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse each line, adding ``status``, ``starttime`` and any additional trip ``fields``.

    ``status`` is ``bad_json`` if the line is not exactly one strict JSON object, ``bad_start`` if
    ``starttime`` is not a valid ISO timestamp, and ``ok`` otherwise. The trip columns are null for
    invalid lines.
    """
    schema = schemas.select_fields(schemas.EXPORTED_TRIP, "starttime", *fields)
    return with_validation_status(
        decode_object(lines, "line", schema), _LINE_STATUS, schema
    )


def valid_trip_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Decode lines with :func:`decode_trip_lines` and keep only the valid ones."""
    return filter_valid_rows(decode_trip_lines(lines, *fields))


def extract_document_start_times(files: DataFrame) -> DataFrame:
    """Explode each document into one row per array element, with ``status`` and ``starttime``.

    An element is ``ok`` if it is an object whose ``starttime`` is a valid timestamp in whole
    seconds, and ``bad_element`` otherwise. A document without elements still produces one row:
    ``empty`` for an empty array, or ``unreadable`` if it is not exactly one complete, strict JSON
    array.
    """
    elements = _classify_elements(
        pluck_from_array(files, "content", "starttime"), "element"
    )
    return elements.select("file_name", "status", "starttime")


def decode_trip_files(files: DataFrame) -> DataFrame:
    """Decode documents into one row per array element, with ``element_no`` and all trip columns.

    Rows and statuses match :func:`extract_document_start_times`. ``rejected_text`` holds the
    invalid element or the unreadable document.
    """
    start_time_sql = "try_variant_get(element, '$.starttime', 'string')"
    field_exprs = {
        **element_fields("element", schemas.EXPORTED_TRIP),
        "starttime": "starttime",
    }
    return _classify_elements(
        decode_array(files, "content"), start_time_sql
    ).selectExpr(
        "file_name",
        "element_no",
        "status",
        "if(status = 'bad_element', coalesce(to_json(element), 'null'), content) AS rejected_text",
        *(f"if({IS_OK}, {expr}, NULL) AS {name}" for name, expr in field_exprs.items()),
    )


def _classify_elements(documents: DataFrame, start_time_sql: str) -> DataFrame:
    return (
        documents.selectExpr(
            "file_name",
            "elements",
            "elements IS NULL AS unreadable",
            "if(elements IS NULL, content, NULL) AS content",
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (element_no, element)"
        )
        .selectExpr(
            "*", f"{iso_time_sql(start_time_sql, allow_fraction=False)} AS starttime"
        )
        .selectExpr("*", f"{_ELEMENT_STATUS} AS status")
    )
