"""Column expressions for formatting the messages that jobs publish."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from kerbflow.functions.times import iso_text


def to_json_object(df: DataFrame, *cols: str) -> Column:
    """Serialize the given columns as a JSON object with ISO timestamps and explicit nulls."""
    ts_cols = {
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    }
    values = [
        iso_text(F.col(col)).alias(col) if col in ts_cols else F.col(col)
        for col in cols
    ]
    return F.to_json(F.struct(*values), {"ignoreNullFields": "false"})


def day_metric_json(day: Column, metric: Column) -> Column:
    """Format a date string and a metric as a JSON array, e.g. ``["2016-02-26", 364]``."""
    return F.concat(F.lit('["'), day, F.lit('", '), metric.cast("string"), F.lit("]"))


def collect_ranked_stations() -> Column:
    """Aggregate ``rank``, ``station`` and ``trips`` into an array of structs sorted by rank."""
    return F.array_sort(F.collect_list(F.struct("rank", "station", "trips")))


def join_station_names(ranked_stations: Column) -> Column:
    """Join the station names from :func:`collect_ranked_stations` with a comma and a space."""
    return F.concat_ws(", ", ranked_stations["station"])
