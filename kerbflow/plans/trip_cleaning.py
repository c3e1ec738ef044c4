"""Curated tables built from the raw trips: cleaned trips and station history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kerbflow import rules, schemas
from kerbflow.functions import times
from kerbflow.functions.geometry import has_fix
from kerbflow.functions.messages import to_json_object
from kerbflow.operators.lookup import LookupTable
from kerbflow.sinks.tables import FullRefreshTable, Table
from kerbflow.sources.status import IS_OK, OK
from kerbflow.sources.warehouse import read_table, table_path
from kerbflow.workspace import materialize, materialize_with_metrics, new_scratch_path

_STATUS = """
    CASE WHEN starttime IS NULL THEN 'no_start'
         WHEN tripduration IS NULL OR tripduration <= 0 THEN 'bad_duration'
         WHEN start_station_id IS NULL THEN 'no_station'
         ELSE 'ok' END
"""

_CLEAN_COLUMNS = f"{schemas.to_ddl(schemas.BIKE_TRIPS)}, copies bigint, digest binary"


def clean_trip_table(path: str) -> Table:
    """Return the valid trips table of :func:`run_trip_cleaning`, a source for any trip job."""
    return Table(path, _CLEAN_COLUMNS, time="starttime")


def quarantined_trip_table(path: str) -> Table:
    """Return the quarantine table for trips rejected by :func:`run_trip_cleaning`."""
    return Table(path, f"{_CLEAN_COLUMNS}, status string")


def station_history_table(path: str) -> Table:
    """Return the output table of :func:`run_station_history`."""
    columns = """
        station_id bigint, version_no int, station_name string, latitude double, longitude double,
        valid_from date, valid_to date, trips bigint
    """
    return FullRefreshTable(path, columns)


def clean_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Deduplicate and repair trips, adding ``copies``, ``status`` and the raw row's ``digest``.

    A missing duration is derived from the start and stop times. A missing station ID is looked up
    in ``stations`` if exactly one station has that exact name, and known stations get their
    canonical name. ``status`` is then the first match among ``no_start``, ``bad_duration`` (null or
    non-positive), ``no_station`` (no start station ID) and ``ok``.
    """
    columns = schemas.BIKE_TRIPS.names
    elapsed = times.seconds_between(F.col("starttime"), F.col("stoptime")).cast(
        "bigint"
    )
    df = (
        trips.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.unhex(F.sha2(to_json_object(trips, *columns), 256)))
        .withColumn("tripduration", F.coalesce("tripduration", elapsed))
    )
    station_dim = stations.selectExpr(
        "station_id AS id", "station_name AS name"
    ).dropna()
    name_counts = station_dim.groupBy("name").agg(
        F.min("id").alias("id"), F.count("*").alias("stations")
    )
    id_lookup = LookupTable(
        name_counts.where("stations = 1").selectExpr("name AS known", "id"), ["known"]
    )
    name_lookup = LookupTable(station_dim.selectExpr("id AS known", "name"), ["known"])
    for endpoint in ("start", "end"):
        id_col = f"{endpoint}_station_id"
        name_col = f"{endpoint}_station_name"
        df = id_lookup.join(df.withColumn("known", F.col(name_col)))
        df = df.withColumn(id_col, F.coalesce(id_col, "id"))
        df = name_lookup.join(df.withColumn("known", F.col(id_col)))
        df = df.withColumn(name_col, F.coalesce("name", name_col)).drop(
            "known", "id", "name"
        )
    return df.withColumn("status", F.expr(_STATUS))


def run_trip_cleaning(
    spark: SparkSession,
    source: str,
    stations_path: str,
    output_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Clean trips, appending valid rows to the output table and invalid rows to quarantine.

    Only trips whose digest is not yet in the target table are appended, so reruns are idempotent,
    even after a crash. Existing rows keep the repairs and ``copies`` of the run that first wrote
    them. Returns the rows of both tables with their ``status``.
    """
    trips = read_table(spark, source, schemas.BIKE_TRIPS)
    cleaned = clean_trips(
        trips, read_table(spark, stations_path, schemas.BIKE_STATIONS)
    )
    valid_table = clean_trip_table(output_path)
    quarantine_table = quarantined_trip_table(quarantine_path)

    def read_stored_trips() -> DataFrame:
        return (
            valid_table.read(spark)
            .withColumn("status", F.lit(OK))
            .unionByName(quarantine_table.read(spark))
        )

    new_trips = cleaned.join(read_stored_trips(), ["digest", "status"], "left_anti")
    is_ok = F.expr(IS_OK)
    # Rebalance by day so each task writes to a few partitions instead of all of them.
    rebalanced = new_trips.withColumn("day", F.to_date("starttime")).hint(
        "rebalance", "day"
    )
    to_append, metrics = materialize_with_metrics(
        rebalanced, unusable=F.count_if(~is_ok)
    )
    valid_table.write(to_append.where(is_ok))
    if metrics["unusable"]:
        quarantine_table.write(to_append.where(~is_ok))
    return read_stored_trips().drop("digest")


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC. Uses a UDF because Spark has no built-in for this."""
    return F.pandas_udf(lambda series: series.str.normalize("NFC"), StringType())(text)


def compute_daily_station_states(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per station and ``day``, with the most common name and position as ``state``.

    Names are compared ignoring case, surrounding spaces and Unicode form. Ties resolve to the
    smallest state. Trips are pre-aggregated, so only one name per station, day and spelling is
    normalized.
    """
    latitude, longitude = rules.start_position()
    variant_counts = (
        trips.where(has_fix(latitude, longitude) & (F.trim("start_station_name") != ""))
        .where("starttime IS NOT NULL AND start_station_id IS NOT NULL")
        .groupBy(
            F.col("start_station_id").alias("station_id"),
            F.to_date("starttime").alias("day"),
            "start_station_name",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )
        .agg(rules.trip_count())
    )
    state_cols = ("station_name", "latitude", "longitude")
    total_trips = F.sum("trips").alias("trips")
    most_common_state = F.min(
        F.struct(-F.col("trips"), F.struct(*state_cols).alias("state"))
    )["state"]
    return (
        variant_counts.withColumn(
            "station_name", _normalize_nfc(F.lower(F.trim("start_station_name")))
        )
        .repartition("station_id", "day")
        .groupBy("station_id", "day", *state_cols)
        .agg(total_trips)
        .groupBy("station_id", "day")
        .agg(most_common_state.alias("state"), total_trips)
    )


def build_station_versions(trips: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per station and period of unchanged name and position.

    Days without trips do not close a version, and reverting to an earlier state opens a new one.
    ``valid_to`` is the first day of the next version, or null. The window functions run on data
    already aggregated to one row per station and day.
    """
    day_window = Window.partitionBy("station_id").orderBy("day")
    version_window = Window.partitionBy("station_id").orderBy("version_no")
    return (
        compute_daily_station_states(trips)
        .withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(day_window))
        )
        .withColumn("version_no", F.count_if("changed").over(day_window).cast("int"))
        .select("station_id", "version_no", "state.*", "day", "trips")
        .groupBy("station_id", "version_no", "station_name", "latitude", "longitude")
        .agg(F.min("day").alias("valid_from"), F.sum("trips").alias("trips"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
    )


def run_station_history(
    spark: SparkSession, source: str, output_path: str
) -> DataFrame:
    """Rebuild each station's name and position history, writing the table only if it changed."""
    history_table = station_history_table(output_path)
    versions = build_station_versions(read_table(spark, source, schemas.BIKE_TRIPS))
    history_table.write_if_changed(materialize(versions))
    return history_table.read(spark).withColumnRenamed("version_no", "version")


def build_clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, repaired trips with their copy count and validation status."""
    input_paths = table_path(data_dir, "bike_trips"), table_path(
        data_dir, "bike_stations"
    )
    output_dir = new_scratch_path(spark, "clean-trips")
    cleaned = run_trip_cleaning(
        spark, *input_paths, f"{output_dir}/usable", f"{output_dir}/quarantine"
    )
    station_cols = [
        f"{endpoint}_station_{field}"
        for endpoint in ("start", "end")
        for field in ("id", "name")
    ]
    time_cols = "tripduration", "starttime", "stoptime"
    return cleaned.select("status", "copies", *time_cols, *station_cols, "bikeid")


def build_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name and position history, with a new version per rename or move."""
    source = table_path(data_dir, "bike_trips")
    return run_station_history(
        spark, source, new_scratch_path(spark, "station-history")
    )
