"""Streams under small batches, stops, crashes and wrong clocks. All messages are made up."""

import json
import logging
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from kerbflow import kafka
from kerbflow.operators.lookup import BROADCAST_LIMIT_SETTING
from kerbflow.plans.last_week import run_trip_replay
from kerbflow.plans.revenue import run_revenue_backfill
from kerbflow.session import scoped_settings
from kerbflow.sinks.revenue_table import read_revenue
from kerbflow.sinks.topics import to_segmented_messages, publish
from kerbflow.sources.rides import stream_ride_messages
from kerbflow.sources.warehouse import ride_messages
from kerbflow.streaming import (
    crossings,
    ingest,
    live_revenue,
    live_rides,
    live_rides_sql,
    live_stations,
    live_stations_sql,
    live_trips,
    runtime,
    trip_archive,
    trip_archive_sql,
)
from kerbflow.streaming.replay import MIN_BATCHES_SETTING, Replay, replay_rides
from kerbflow.streaming.runtime import StreamOptions
from tests.support import (
    after,
    assert_matches_sql,
    at,
    make_bbox_ring,
    write_stream_file,
    write_landing_file,
    message,
    polygon,
    read_published_messages,
    collect_sorted_rows,
    fetch_sql_rows,
    make_trip,
    write_feature_collection,
    write_table,
)


class JobDirs:
    """The folders of one job."""

    def __init__(self, folder):
        (folder / "source").mkdir()
        self.source, self.table, self.topic = (
            str(folder / name) for name in ("source", "table", "topic")
        )
        boroughs = [("Mid", polygon(make_bbox_ring(1, 1, 2, 2)))]
        self.shapes = write_feature_collection(folder / "shapes", boroughs)
        self.options = StreamOptions(
            str(folder / "checkpoint"), drain=True, partitions=2, disorder_seconds=0
        )


@pytest.fixture
def site(tmp_path):
    return JobDirs(tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Run a job so that it fails after writing a batch, before the checkpoint records that."""
    real_start = runtime.start

    def start_failing(stream, handle, *arguments, **named):
        def handle_then_fail(batch):
            handle(batch)
            raise RuntimeError("made-up crash")

        return real_start(stream, handle_then_fail, *arguments, **named)

    def run(job, *arguments):
        with monkeypatch.context() as patch:
            patch.setattr(runtime, "start", start_failing)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job(*arguments)

    return run


def make_taxi_job_runner(spark, site, start, *locations):
    """A function that delivers some messages and runs the job until it has read them."""

    def run(*messages):
        if messages:
            write_stream_file(site.source, "ride_messages", list(messages))
        query = start(spark, site.source, *locations, site.options)
        query.awaitTermination()
        return query

    return run


def trip_lines(*trips):
    return "".join(
        json.dumps({"starttime": f"2016-02-20T{clock}:00", "start_station_name": name})
        + "\n"
        for clock, name in trips
    )


def test_revenue_survives_a_crash_and_holds_only_increments(spark, site, crash, caplog):
    caplog.set_level(logging.INFO, "kerbflow")
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_borough_revenue, site.shapes, site.table
    )
    run(
        message(1, 10),
        {**message(2, 10), "payload": "{"},
        message(3, 10, latitude="north"),
    )
    crash(
        run,
        message(4, 20, 599, meter_increment=2),
        message(5, 20, 600, meter_increment=4),
    )
    run(message(6, 300, 601, longitude=9))

    assert collect_sorted_rows(
        read_revenue(spark, site.table).drop("recovered_value")
    ) == [
        ("Mid", 3.0, after(0), after(300)),
        ("unknown", 1.0, after(300), after(600)),
    ]
    assert collect_sorted_rows(spark.read.parquet(site.table).select("value")) == [
        (1.0,),
        (1.0,),
        (2.0,),
    ]
    assert (
        "'ok': 1, 'too_late': 0, 'bad_json': 1, 'no_time': 0, 'bad_position': 1"
        in caplog.text
    )

    backfilled = run_revenue_backfill(
        spark, site.source, site.shapes, site.table, until=after(300)
    )
    assert collect_sorted_rows(backfilled.select("value", "recovered_value")) == [
        (1.0, None),
        (7.0, 4.0),
    ]


def test_revenue_goes_into_a_catalog_table_that_is_created_if_missing(
    spark, site, crash
):
    table = "table:borough_revenue"
    assert read_revenue(spark, table).isEmpty()
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_borough_revenue, site.shapes, table
    )
    crash(run, message(1, 10))
    assert [row.value for row in read_revenue(spark, table).collect()] == [1.0]
    run(message(2, 20, meter_increment=2))
    assert [row.value for row in read_revenue(spark, table).collect()] == [3.0]
    assert collect_sorted_rows(spark.sql("SELECT value FROM borough_revenue")) == [
        (1.0,),
        (2.0,),
    ]


@pytest.mark.parametrize(
    "kind", ["new folder", "existing folder", "existing catalog table"]
)
def test_a_plain_sum_of_the_table_stays_right_between_streams_and_backfills(
    spark, site, kind
):
    columns = "borough string, value double, window_start timestamp_ntz, window_end timestamp_ntz"
    table, existing = site.table, spark.createDataFrame([], columns).write
    if kind == "existing folder":
        existing.parquet(table)
    elif kind == "existing catalog table":
        existing.saveAsTable("four_columns")
        table = "table:four_columns"

    def stored():
        rows = (
            spark.read.parquet(table)
            if table == site.table
            else spark.table("four_columns")
        )
        return sorted(row.value for row in rows.collect())

    run = make_taxi_job_runner(
        spark, site, live_revenue.start_borough_revenue, site.shapes, table
    )
    run(message(1, 10))
    write_stream_file(
        site.source, "ride_messages", [message(2, 20, meter_increment=50)]
    )
    run_revenue_backfill(spark, site.source, site.shapes, table)
    run(message(3, 30, meter_increment=7), message(4, 40, 600, meter_increment=100))
    assert stored() == [1, 57]
    for _ in range(2):
        run_revenue_backfill(spark, site.source, site.shapes, table)
        assert stored() == [1, 57, 100]


def test_a_backfill_finishes_the_windows_of_a_retired_stream(spark, site):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_borough_revenue, site.shapes, site.table
    )
    run(message(1, 10))
    write_stream_file(
        site.source, "ride_messages", [message(2, 20, meter_increment=50)]
    )
    whole = run_revenue_backfill(
        spark, site.source, site.shapes, site.table, open_windows=True
    )
    assert [row.value for row in whole.collect()] == [51]


def test_early_results_come_every_five_and_previews_every_ten_seconds(
    spark, site, monkeypatch
):
    triggers = []
    options = replace(site.options, drain=False)
    monkeypatch.setattr(
        DataStreamWriter, "trigger", lambda w, **how: triggers.append(how) or w
    )
    monkeypatch.setattr(DataStreamWriter, "start", lambda *_, **__: None)
    live_revenue.start_borough_revenue(
        spark, site.source, site.shapes, site.table, options
    )
    live_stations.start_station_previews(spark, site.source, site.topic, options)
    assert triggers == [
        {"processingTime": "5 seconds"},
        {"processingTime": "10 seconds"},
    ]


PRE_EPOCH_OFFSET_SECONDS = -53 * 365 * 86_400


@pytest.mark.parametrize(
    ("start", "table", "figure", "expected"),
    [
        (
            live_revenue.start_sliding_revenue,
            live_revenue.sliding_table,
            "sum(messages)",
            12,
        ),
        (
            live_revenue.start_active_rides,
            live_revenue.active_rides_table,
            "sum(messages)",
            4,
        ),
        (
            live_revenue.start_revenue_panes,
            live_revenue.pane_table,
            "sum(running_value)",
            5,
        ),
        (
            live_rides.start_deduplication,
            live_rides.unique_message_table,
            "count(*)",
            4,
        ),
        (
            live_rides.start_ride_sessions,
            live_rides.session_table,
            "sum(messages * messages)",
            6,
        ),
        (
            live_rides.start_ride_matching,
            live_rides.match_table,
            "sum(nvl2(fare, 2, 1))",
            4,
        ),
    ],
)
def test_a_lagging_file_and_times_before_1970_lose_no_message(
    spark, site, start, table, figure, expected
):
    def report(ts, status="pickup"):
        return message(ts, ts, ride_id="r", ride_status=status, meter_reading=5)

    for messages in (
        [report(PRE_EPOCH_OFFSET_SECONDS), report(0)],
        [report(200_000)],
        [report(20, "dropoff")],
    ):
        write_stream_file(site.source, "ride_messages", messages)
    site.options = replace(site.options, files_per_batch=1)
    shapes = [site.shapes] if start.__module__ == live_revenue.__name__ else []
    make_taxi_job_runner(spark, site, start, *shapes, site.table)()
    assert table(site.table).read(spark).selectExpr(figure).first()[0] == expected


def test_a_lagging_file_and_times_before_1970_lose_no_trip_from_the_rankings(
    spark, site
):
    old = trip_lines(("10:00", "old")).replace("2016", "1969")
    new = trip_lines(("10:00", "new"))
    arrivals = [(old, "1969-02-20"), (new, "2016-02-20"), (old, "1969-02-20")]
    source = f"{site.source}/lines.parquet"
    for number, (line, day) in enumerate(arrivals):
        landed = {"line": line, "landed_at": at(f"{day}T11:00")}
        write_table(f"{source}/{number}", "trip_lines", [landed])
        start = live_stations.start_busiest_stations
        start(spark, source, site.table, site.topic, site.options).awaitTermination()
    ranking = live_stations.ranking_table(site.table).read(spark)
    assert collect_sorted_rows(ranking.select("station", "trips")) == [
        ("new", 1),
        ("old", 2),
    ]


def test_days_before_1970_are_closed_like_any_other(spark, site):
    write_stream_file(
        site.source,
        "bike_trips",
        [make_trip(f"1969-12-{day}T10:00") for day in (29, 30, 31)],
    )
    start = live_trips.start_daily_trip_counts
    start(spark, site.source, site.topic, site.options).awaitTermination()
    assert sorted(read_published_messages(site.topic)) == [
        '["1969-12-29", 1]',
        '["1969-12-30", 1]',
    ]


@pytest.mark.parametrize("through_kafka", [False, True])
def test_both_trip_streams_take_the_replayed_messages(
    spark, site, monkeypatch, through_kafka
):
    trips = [
        make_trip("2016-03-01T10:00", 60),
        make_trip("2016-03-01T10:01", 120),
        make_trip("2016-03-02T10:00"),
    ]
    archive = write_table(f"{site.shapes}.parquet", "bike_trips", trips)
    run_trip_replay(spark, archive, site.source, at("2022-03-04"))

    def records_in_the_folder(topic, spark, records_per_batch):
        assert (
            topic.source_options(records_per_batch)["maxOffsetsPerTrigger"]
            == "10000000"
        )
        place = (
            "'t' AS topic",
            "0 AS partition",
            "0L AS offset",
            "timestamp(0) AS timestamp",
        )
        return spark.readStream.text(site.source).selectExpr(
            "binary(value) AS value", *place
        )

    monkeypatch.setattr(kafka.KafkaTopic, "subscribe", records_in_the_folder)
    source = "kafka://a:9092/t" if through_kafka else site.source
    other_options = replace(site.options, checkpoint=f"{site.options.checkpoint}-2")
    live_trips.start_daily_trip_counts(
        spark, source, site.topic, site.options
    ).awaitTermination()
    live_trips.start_average_duration(
        spark, source, site.table, other_options
    ).awaitTermination()
    assert read_published_messages(site.topic) == ['["2016-03-01", 2]']
    averages = live_trips.average_duration_table(site.table).read(spark)
    assert [row[1:] for row in collect_sorted_rows(averages)] == [(2, 90), (1, 600)]


def test_the_deduplicated_table_feeds_the_revenue_jobs_with_the_right_lateness(
    spark, site
):
    def from_unique(start, name):
        options = replace(site.options, checkpoint=f"{site.topic}/{name}-checkpoint")
        start(
            spark, site.table, site.shapes, f"{site.topic}/{name}", options
        ).awaitTermination()
        return spark.read.parquet(f"{site.topic}/{name}").select("value")

    run = make_taxi_job_runner(spark, site, live_rides.start_deduplication, site.table)
    copies = message(3, 0, 700), message(1, 0, 1), message(2, 0, 2)
    run(*copies, message(4, 1, 600, meter_increment=9))
    assert collect_sorted_rows(
        from_unique(live_revenue.start_borough_revenue, "windows")
    ) == [(1.0,)]
    assert (
        collect_sorted_rows(from_unique(live_revenue.start_sliding_revenue, "sliding"))
        == [(1.0,)] * 3
    )


def test_a_source_without_arrival_times_is_refused(spark, site):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_sliding_revenue, site.shapes, site.table
    )
    with pytest.raises(StreamingQueryException, match="without publish_time"):
        run({**message(1, 0), "publish_time": None})


def test_a_running_job_reports_a_window_before_it_has_ended(spark, site):
    options = replace(site.options, drain=False)
    query = live_revenue.start_borough_revenue(
        spark, site.source, site.shapes, site.table, options
    )
    try:
        write_stream_file(site.source, "ride_messages", [message(1, 10)])
        give_up = time.monotonic() + 120
        while read_revenue(spark, site.table).isEmpty() and time.monotonic() < give_up:
            time.sleep(1)
        assert query.isActive
        assert [row.value for row in read_revenue(spark, site.table).collect()] == [1.0]
    finally:
        query.stop()


def test_panes_are_whole_even_if_a_batch_ends_inside_one(spark, site, crash):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_revenue_panes, site.shapes, site.table
    )
    run(message(1, 0, 1), message(2, 0, 6, meter_increment=2))
    crash(run, message(3, 0, 7, meter_increment=4))
    run(message(4, 0, 300, meter_increment=8), message(5, 0, 600))
    table = live_revenue.pane_table(site.table)
    assert [row[2:] for row in collect_sorted_rows(table.read(spark))] == [
        (after(0), "early", 1.0, 1.0),
        (after(5), "early", 6.0, 7.0),
        (after(300), "late", 8.0, 15.0),
    ]
    assert table.history(spark).count() == 4


def test_day_totals_are_replaced_and_not_doubled(spark, site, crash):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_day_to_date_revenue, site.shapes, site.table
    )
    crash(run, message(1, 50))
    run(message(2, 0, 900_000, meter_increment=2))
    totals = live_revenue.day_to_date_table(site.table).read(spark)
    assert collect_sorted_rows(totals) == [(after(0).date(), "Mid", 2, 3.0, after(50))]


def test_sliding_windows_resume_and_work_without_a_broadcast(spark, site, crash):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_sliding_revenue, site.shapes, site.table
    )
    with scoped_settings(spark, {BROADCAST_LIMIT_SETTING: "0"}):
        crash(run, message(1, 0))
        run(message(2, 300, 599, meter_increment=2), message(3, 0, 600))
    windows = collect_sorted_rows(live_revenue.sliding_table(site.table).read(spark))
    assert [(start, borough, value) for start, borough, *_, value in windows] == [
        (after(start), "Mid", value)
        for start, value in [(-600, 1), (-300, 3), (0, 3), (300, 2)]
    ]


def test_average_durations_span_batches_and_crashes(spark, site, crash):
    def run(name, seconds):
        sent = {"starttime": "2016-02-29T10:05:00", "tripduration": seconds}
        write_landing_file(site.source, name, json.dumps(sent))
        query = live_trips.start_average_duration(
            spark, site.source, site.table, site.options
        )
        query.awaitTermination()

    crash(run, "a", -10)
    run("b", 30)
    averages = live_trips.average_duration_table(site.table).read(spark)
    assert collect_sorted_rows(averages) == [(at("2016-02-29T10:00"), 2, 10.0)]


def test_a_stateful_job_can_be_tried_out_on_the_console(spark, site):
    start = live_trips.start_daily_trip_counts
    options = replace(site.options, partitions=8)
    for year in (2016, 2017):
        days = [at(f"{year}-01-01") + timedelta(days=day) for day in range(300)]
        write_stream_file(site.source, "bike_trips", [make_trip(day) for day in days])
        query = start(spark, site.source, "console:", options)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_a_fast_clock_closes_no_window_and_no_state_is_kept(spark, site):
    run = make_taxi_job_runner(
        spark, site, live_revenue.start_active_rides, site.shapes, site.table
    )
    site.options = replace(site.options, files_per_batch=1)
    arrivals = [(0, 1), (900_000, 2), (1, 3), (2, 599), (600, 600), (601, 601)]
    for number, (ts, published_at) in enumerate(arrivals):
        write_stream_file(
            site.source,
            "ride_messages",
            [message(number, ts, published_at, ride_id=str(ts))],
        )
    query = run()
    windows = collect_sorted_rows(
        live_revenue.active_rides_table(site.table).read(spark)
    )
    assert [(start, count) for start, _, count, _ in windows] == [
        (after(0), 3),
        (after(600), 2),
        (after(900_000), 1),
    ]
    assert not any(progress.stateOperators for progress in query.recentProgress)


def test_copies_are_removed_across_batches_and_crashes(spark, site, crash):
    run = make_taxi_job_runner(spark, site, live_rides.start_deduplication, site.table)
    run(message(1, 0), message(1, 0))
    crash(run, message(0, 0, 50), message(2, 1, 60))
    run(message(3, 1, 70), message(4, 0, 86_399), message(5, 2, 86_402))
    unique = live_rides.unique_message_table(site.table).read(spark)
    assert collect_sorted_rows(unique.select("ts", "message_id")) == [
        (after(0), 1),
        (after(1), 2),
    ]


def test_a_copy_that_is_too_late_does_not_displace_the_timely_one(spark, site):
    run = make_taxi_job_runner(spark, site, live_rides.start_deduplication, site.table)
    run(message(2, 0, 86_400), message(1, 0, 1))
    unique = live_rides.unique_message_table(site.table).read(spark)
    assert collect_sorted_rows(unique.select("message_id")) == [(1,)]


def test_the_deduplicated_stream_has_each_message_under_one_of_its_ids(spark, data_dir):
    unique = live_rides.stream_dedup_ride_messages(spark, data_dir)
    assert_matches_sql(
        unique.drop("message_id"), data_dir, live_rides_sql.UNIQUE_MESSAGES
    )
    copies = set(
        fetch_sql_rows(data_dir, "SELECT ts, payload, message_id FROM ride_messages")
    )
    assert set(collect_sorted_rows(unique.drop("meter_increment"))) <= copies


def test_a_late_message_joins_two_sessions(spark, site, crash):
    run = make_taxi_job_runner(spark, site, live_rides.start_ride_sessions, site.table)

    def sessions():
        return collect_sorted_rows(live_rides.read_sessions(spark, site.table))

    run(message(1, 0, ride_id="r"), message(2, 600, ride_id="r"))
    assert len(sessions()) == 2
    crash(run, message(3, 300, 899, ride_id="r"))
    run(message(4, 1500, ride_id="r"))
    joined = ("r", after(0), after(600), 3, 3.0)
    still_open = ("r", after(1500), after(1500), 1, 1.0)
    assert sessions() == [joined, still_open]


def test_pickups_get_their_first_dropoff_whichever_comes_first(spark, site, crash):
    def end(ride_id, status, ts, published_at, reading=None):
        report = {"ride_id": ride_id, "ride_status": status, "meter_reading": reading}
        return message(0, ts, published_at, **report)

    run = make_taxi_job_runner(spark, site, live_rides.start_ride_matching, site.table)
    run(
        end("a", "pickup", 0, 1),
        end("b", "dropoff", 90, 91, 7),
        end("c", "pickup", 0, 92),
    )
    late_pickup = end("b", "pickup", 0, 599)
    crash(
        run, late_pickup, end("a", "dropoff", 900, 901, 9), end("d", "pickup", 902, 902)
    )
    run(end("a", "dropoff", 800, 1399, 8), end("x", "dropoff", 7000, 7000))
    run(end("c", "dropoff", 7200, 7799, 5))
    assert collect_sorted_rows(live_rides.match_table(site.table).read(spark)) == [
        ("a", after(0), after(800), 8.0),
        ("b", after(0), after(90), 7.0),
        ("c", after(0), after(7200), 5.0),
        ("d", after(902), None, None),
    ]
    written = (
        live_rides.match_table(site.table).history(spark).groupBy("ride_id").count()
    )
    assert collect_sorted_rows(written) == [("a", 3), ("b", 1), ("c", 2), ("d", 1)]


def test_a_day_is_published_once_when_a_later_trip_is_counted(spark, site, crash):
    def run(*trips):
        write_stream_file(site.source, "bike_trips", list(trips))
        start = live_trips.start_daily_trip_counts
        start(spark, site.source, site.topic, site.options).awaitTermination()

    run(make_trip("2016-02-28T10:00"), make_trip("2016-03-05T00:00", seconds=None))
    assert read_published_messages(site.topic) == []
    crash(run, make_trip("2016-02-28T23:59:59"), make_trip("2016-02-29T00:00"))
    run(make_trip("2016-02-29T01:00"))
    assert read_published_messages(site.topic) == ['["2016-02-28", 2]']


def test_trips_of_a_closed_day_are_warned_of(spark, site, caplog):
    for day in (1, 2, 3, 1):
        write_stream_file(
            site.source, "bike_trips", [make_trip(f"2016-03-0{day}T10:00")]
        )
    options = replace(site.options, files_per_batch=1)
    live_trips.start_daily_trip_counts(
        spark, site.source, site.topic, options
    ).awaitTermination()
    give_up = time.monotonic() + 30
    while "closed windows" not in caplog.text and time.monotonic() < give_up:
        time.sleep(0.1)
    assert "Batch 3 had rows of closed windows" in caplog.text


def test_a_station_climbs_into_the_ranking_with_all_its_trips(spark, site, crash):
    def run(landed_at, *trips):
        write_landing_file(
            site.source,
            landed_at.replace(":", ""),
            trip_lines(*trips),
            f"2016-02-20T{landed_at}",
        )
        start = live_stations.start_busiest_stations
        start(
            spark, site.source, site.table, site.topic, site.options
        ).awaitTermination()

    run("10:30", *(("10:00", name) for name in "abcdefghijk"))
    crash(run, "13:59", ("11:59", "k"))
    run("14:00", ("10:00", "j"), ("10:00", "j"))
    ranking = collect_sorted_rows(live_stations.ranking_table(site.table).read(spark))
    assert [row[2:] for row in ranking] == [
        ("k", 2),
        *((name, 1) for name in "abcdefghi"),
    ]
    revisions = [json.loads(text) for text in read_published_messages(site.topic)]
    leaders = [(sent["revision"], sent["stations"][0]["station"]) for sent in revisions]
    assert leaders == [(0, "a"), (1, "k")]


def test_previews_cover_the_open_windows_with_their_totals_so_far(spark, site, crash):
    def run(landed_at, *trips):
        write_landing_file(
            site.source,
            landed_at.replace(":", ""),
            trip_lines(*trips),
            f"2016-02-20T{landed_at}",
        )
        start = live_stations.start_station_previews
        start(spark, site.source, site.topic, site.options).awaitTermination()

    write_landing_file(
        site.source, "first", trip_lines(("10:00", "a")), "2016-02-20T10:30"
    )
    run("12:30", ("11:00", "a"), ("12:00", "b"))
    crash(run, "14:00", ("13:00", "b"))
    run("13:00", ("10:00", "a"))
    previews = live_stations.read_previews(spark, site.topic)
    assert collect_sorted_rows(
        previews.selectExpr("station", "trips", "is_final", "hour(landed_until)")
    ) == [
        ("a", 1, False, 10),
        ("a", 2, False, 12),
        ("a", 2, True, 14),
        ("a", 3, True, 14),
        ("b", 1, False, 12),
        ("b", 2, False, 14),
    ]


@pytest.mark.parametrize(("batches", "split_bytes"), [("2", "128m"), ("3", "32k")])
def test_previews_match_their_statement_in_any_batches(
    spark, data_dir, batches, split_bytes
):
    settings = {
        MIN_BATCHES_SETTING: batches,
        "spark.sql.files.maxPartitionBytes": split_bytes,
    }
    with scoped_settings(spark, settings):
        previews = live_stations.stream_early_station_previews(spark, data_dir)
    assert_matches_sql(previews, data_dir, live_stations_sql.PREVIEWS)
    is_closed = "landed_until >= window_end + INTERVAL 2 HOURS"
    assert previews.filter(f"is_final != ({is_closed})").isEmpty()


def test_merging_counts_no_file_twice(spark, site, crash):
    def run():
        start = live_stations.start_daily_station_counts
        start(spark, site.source, site.table, site.options).awaitTermination()
        return collect_sorted_rows(
            live_stations.daily_count_table(site.table).read(spark).drop("trip_date")
        )

    write_landing_file(
        site.source, "a", trip_lines(("10:00", "a"), ("10:00", "b")), "2016-04-20T10:30"
    )
    crash(run)
    # A file that keeps an old time, as after a copy, is merged all the same.
    write_landing_file(
        site.source, "b", trip_lines(("11:00", "a"), ("11:00", "c")), "2016-02-21T00:00"
    )
    recent = at("2016-04-20T10:30")
    old = at("2016-02-21T00:00")
    assert run() == run() == [("a", 2, recent), ("b", 1, recent), ("c", 1, old)]


def test_a_message_load_quarantines_payloads_and_adds_nothing_twice(spark, site, crash):
    run = make_taxi_job_runner(
        spark, site, ingest.start_ride_message_load, site.table, site.topic
    )
    crash(run, message(1, 0, ride_id="r"), {**message(2, 0), "payload": "cut off"})
    run()
    run()
    typed, quarantine = ingest.message_tables(site.table, site.topic)
    assert collect_sorted_rows(typed.read(spark).select("message_id", "ride_id")) == [
        (1, "r")
    ]
    assert collect_sorted_rows(quarantine.read(spark).select("status", "payload")) == [
        ("bad_json", "cut off")
    ]


@pytest.mark.parametrize(
    ("start", "tables", "layout", "faults"),
    [
        (ingest.start_trip_line_load, ingest.line_tables, "{}7\n", "bad_json bad_json"),
        (
            ingest.start_trip_file_load,
            ingest.document_tables,
            "[{},7]",
            "bad_element unreadable",
        ),
    ],
)
def test_a_file_load_skips_what_it_has_loaded(
    spark, site, start, tables, layout, faults
):
    for name, text in [("a", layout.format(trip_lines(("10:00", "Café")))), ("b", "[")]:
        write_landing_file(site.source, name, text)
        start(
            spark, site.source, site.table, site.topic, site.options
        ).awaitTermination()
    typed, quarantine = (table.read(spark) for table in tables(site.table, site.topic))
    [loaded] = typed.collect()
    assert (loaded.starttime, loaded.start_station_name) == (
        at("2016-02-20T10:00"),
        "Café",
    )
    set_aside = sorted((row.file_name[-1], *row[-2:]) for row in quarantine.collect())
    assert set_aside == list(zip("ab", faults.split(), "7["))


def test_a_replay_delivers_every_row_in_order_of_arrival(spark, sample_dir):
    archive = ride_messages(spark, sample_dir).repartition(3)
    batches = []
    replay = Replay(archive, "publish_time", least_batches=4)
    arrivals = stream_ride_messages(spark, replay.source).select("publish_time")
    query = runtime.start(
        arrivals,
        lambda new: batches.append(collect_sorted_rows(new.rows)),
        replay.options,
    )
    replay.feed(query)
    assert len(batches) == 4
    assert [row for batch in batches for row in batch] == collect_sorted_rows(
        archive.select("publish_time")
    )


def test_a_replay_into_a_stopped_job_fails_rather_than_lose_rows(spark, sample_dir):
    replay = replay_rides(spark, sample_dir)
    query = runtime.start(
        stream_ride_messages(spark, replay.source), print, replay.options
    )
    query.stop()
    with pytest.raises(RuntimeError, match="stopped during the replay"):
        replay.feed(query)


def test_a_backfill_at_a_pause_books_open_windows_and_the_stream_resumes(spark, site):
    def backfill(paused_at):
        run_revenue_backfill(
            spark, site.source, site.shapes, site.table, paused_at=paused_at
        )
        return collect_sorted_rows(spark.read.parquet(site.table).select("value"))

    run = make_taxi_job_runner(
        spark, site, live_revenue.start_borough_revenue, site.shapes, site.table
    )
    run(
        message(1, 10),
        message(2, 20, 700, meter_increment=20),
        message(3, 700, meter_increment=3),
    )
    write_stream_file(
        site.source, "ride_messages", [message(4, 701, meter_increment=400)]
    )
    assert backfill(after(701)) == backfill(after(701)) == [(1,), (3,), (20,)]
    run()
    assert collect_sorted_rows(read_revenue(spark, site.table).select("value")) == [
        (21,),
        (403,),
    ]
    with pytest.raises(ValueError, match="has read beyond"):
        backfill(after(600))


@pytest.fixture
def crossing_job(spark, site, tmp_path):
    boroughs = [
        ("West", polygon(make_bbox_ring(1, 1, 2, 2))),
        ("East", polygon(make_bbox_ring(2, 1, 3, 2))),
    ]
    shapes = write_feature_collection(tmp_path / "two-boroughs", boroughs)
    return make_taxi_job_runner(
        spark, site, crossings.start_borough_crossings, shapes, site.table
    )


def make_ride_point(ts, longitude, published=None):
    return message(ts, ts, published, ride_id="r", longitude=longitude)


def test_a_crossing_is_stored_once_and_only_when_nothing_can_change_it(
    spark, site, crossing_job, crash
):
    def entries(rows):
        return collect_sorted_rows(rows.select("message_id", "to_borough"))

    table = crossings.crossing_table(site.table)
    crossing_job(make_ride_point(0, 1.5), make_ride_point(100, 2.5), message(1, 649))
    assert entries(table.read(spark)) == []
    crash(
        crossing_job,
        make_ride_point(50, 2.5, 649),
        make_ride_point(40, 2.5, 650),
        message(2, 700),
    )
    crossing_job(
        make_ride_point(1000, 9.0),
        make_ride_point(1900, 1.5),
        make_ride_point(3701, 2.5),
    )
    crossing_job(make_ride_point(3702, 1.5), make_ride_point(3702, 1.5))
    assert entries(table.read(spark)) == [(50, "East"), (1900, "West")]
    so_far = crossings.read_crossings(spark, site.table, site.options.checkpoint)
    assert entries(so_far) == [(50, "East"), (1900, "West"), (3702, "West")]


def test_points_of_a_lagging_file_are_warned_of(crossing_job, caplog):
    crossing_job(make_ride_point(0, 1.5), make_ride_point(900, 1.5))
    with caplog.at_level(logging.WARNING):
        crossing_job(make_ride_point(10, 2.5))
    assert "had 1 points in settled spans" in caplog.text


def test_the_archive_holds_the_replayed_week_in_order(spark, data_dir):
    archived = trip_archive.stream_archive_trip_topic(spark, data_dir)
    assert_matches_sql(
        archived.drop("arrival_no"), data_dir, trip_archive_sql.ARCHIVED_TRIPS
    )
    numbers, starts = zip(
        *collect_sorted_rows(archived.select("arrival_no", "shifted_start"))
    )
    assert numbers == tuple(range(1, len(numbers) + 1)) and starts == tuple(
        sorted(starts)
    )


def test_trips_are_numbered_as_sent_over_splits_batches_and_a_crash(
    spark, site, crash, capsys
):
    def send(first, last):
        # Later messages start earlier, so that numbering by time would show.
        trips = spark.range(first, last + 1, numPartitions=3).selectExpr(
            "id AS tripduration",
            "concat('2016-02-20T10:00:', 59 - id) AS starttime",
            "double('inf') AS end_station_latitude",
        )
        publish(
            trips.selectExpr("to_json(struct(*)) AS message"),
            site.source,
            in_order=True,
        )

    def run(print_trips=False):
        locations = site.source, site.table, site.topic
        options = replace(site.options, files_per_batch=2)
        with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
            query = trip_archive.start_trip_archive(
                spark, *locations, options, print_trips
            )
        query.awaitTermination()

    send(1, 15)
    write_landing_file(site.source, "counts", '["2016-02-20", 15]\n')
    crash(run)
    send(16, 30)
    run(print_trips=True)
    stored = spark.read.parquet(site.table)
    shown = stored.select("arrival_no", "tripduration", "end_station_latitude")
    assert collect_sorted_rows(shown) == [
        (number, number, float("inf")) for number in range(1, 31)
    ]
    printed = map(json.loads, capsys.readouterr().out.splitlines())
    assert [sent["tripduration"] for sent in printed] == list(range(1, 31))
    assert collect_sorted_rows(spark.read.parquet(site.topic).select("message")) == [
        ('["2016-02-20", 15]',)
    ]


def test_the_records_of_a_topic_are_numbered_partition_by_partition(spark):
    records = spark.range(4, numPartitions=2).selectExpr(
        "'trips' AS topic", "1 - id DIV 2 AS partition", "binary(string(id)) AS value"
    )
    numbered = trip_archive.add_arrival_number(
        to_segmented_messages(records), earlier=10
    )
    expected = [(11, "2"), (12, "3"), (13, "0"), (14, "1")]
    assert collect_sorted_rows(numbered.select("arrival_no", "message")) == expected
