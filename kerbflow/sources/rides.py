"""Read taxi messages and decode their meter report payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow import kafka, schemas
from kerbflow.functions.times import from_instant, iso_time_sql
from kerbflow.operators.strict_json import decode_object
from kerbflow.sources.status import with_validation_status, filter_valid_rows
from kerbflow.sources.warehouse import BatchLimits, stream_table

ERROR_STATUSES = ("bad_json", "no_time", "bad_position", "bad_increment")

# Payload fields required for validation; these are always decoded.
_CHECKED_FIELDS = ("latitude", "longitude", "meter_increment")

_STATUS = """
    CASE WHEN NOT is_object THEN 'bad_json'
         WHEN ts IS NULL THEN 'no_time'
         WHEN array_contains(mistyped, 'latitude') OR array_contains(mistyped, 'longitude')
         THEN 'bad_position'
         WHEN meter_increment IS NULL THEN 'bad_increment'
         ELSE 'ok' END
"""


def stream_ride_messages(
    spark: SparkSession, source: str, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Stream taxi messages from a Kafka topic, folder or table."""
    if topic := kafka.parse_address(source):
        return from_kafka_records(topic.subscribe(spark, limits.records_per_batch))
    return require_publish_time(
        stream_table(spark, source, schemas.RIDE_MESSAGES, limits)
    )


def require_publish_time(messages: DataFrame) -> DataFrame:
    """Fail the query on a null ``publish_time``, since it is needed to determine lateness."""
    error_expr = F.raise_error("the source has messages without publish_time")
    return messages.withColumn("publish_time", F.coalesce("publish_time", error_expr))


def message_digest() -> Column:
    """Return the SHA-256 digest of event time and payload, which is the same for duplicates."""
    return F.unhex(F.sha2(F.concat_ws("|", F.col("ts").cast("string"), "payload"), 256))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to taxi messages.

    The event time comes from the ``ts`` header: either epoch milliseconds or an ISO timestamp (UTC
    unless it includes an offset). The message ID is derived from the Kafka partition and offset.
    """
    ts_header = F.get(
        F.filter("headers", lambda header: header.key == "ts"), 0
    ).value.cast("string")
    return records.withColumn("ts", ts_header).select(
        kafka.record_id().alias("message_id"),
        from_instant(F.col("timestamp")).alias("publish_time"),
        _parse_event_time("ts").alias("ts"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
    )


def _parse_event_time(column: str) -> Column:
    text = F.col(column)
    return (
        F.when(
            text.rlike(r"\A\d{1,14}\z"),
            from_instant(F.timestamp_millis(text.cast("bigint"))),
        )
        .when(
            text.rlike(r"T.*(Z|[+-]\d\d:\d\d)\z"),
            from_instant(text.try_cast("timestamp")),
        )
        .otherwise(F.expr(iso_time_sql(column)))
    )


def decode_reports(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse payloads, adding ``status``, coordinates, ``meter_increment`` and any extra ``fields``.

    The payload columns are null for invalid messages. ``status`` is the first match among:

    * ``bad_json``: the payload is not exactly one strict JSON object;
    * ``no_time``: the message has no event time;
    * ``bad_position``: a coordinate is present and non-null, but not a number;
    * ``bad_increment``: ``meter_increment`` is not a number;
    * ``ok``.
    """
    schema = schemas.select_fields(schemas.METER_REPORT, *_CHECKED_FIELDS, *fields)
    return with_validation_status(
        decode_object(messages, "payload", schema), _STATUS, schema
    )


def valid_reports(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages with :func:`decode_reports` and keep only the valid ones."""
    return filter_valid_rows(decode_reports(messages, *fields))


def filter_reports_by_ride_status(
    messages: DataFrame, statuses: list[str], *fields: str
) -> DataFrame:
    """Return valid reports whose ``ride_status`` is in ``statuses`` (plain words such as 'pickup').

    Pickups and dropoffs are rare, so payloads are prefiltered by substring before JSON parsing. A
    matching payload must contain either the literal status or a Unicode escape.
    """
    payload = F.col("payload")
    may_match = payload.contains("\\u")
    for status in statuses:
        may_match |= payload.contains(status)
    reports = valid_reports(messages.filter(may_match), "ride_status", *fields)
    return reports.filter(F.col("ride_status").isin(statuses))
