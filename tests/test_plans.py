"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from kerbflow import rules
from kerbflow.plans import (
    fleet,
    last_week,
    revenue,
    ride_geography,
    rides,
    station_rankings,
)
from kerbflow.session import scoped_settings
from kerbflow.sources.rides import valid_reports
from kerbflow.sources.warehouse import bike_trips, ride_messages, repartition_small_scan
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_last_week_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    week_df = rules.timed_trips(
        rules.last_week(bike_trips(spark, sample_dir), rules.REPORT_DATE)
    )
    plan = get_physical_plan(last_week.count_daily_trips(week_df))
    assert "GreaterThanOrEqual(starttime,2016-02-24T00:00)" in plan
    assert "LessThanOrEqual(starttime,2016-03-05T00:00)" in plan
    assert "ReadSchema: struct<tripduration:bigint,starttime:timestamp_ntz>" in plan


def test_filters_do_not_reparse_payloads(spark, sample_dir):
    reports_df = valid_reports(ride_messages(spark, sample_dir), "ride_id")
    plan = get_physical_plan(reports_df.filter("latitude > 0 AND ride_id > ''"))
    assert (
        len(re.findall(r"from_json\([^\n]*?payload#", plan)) == 2
    ), "one quick, one careful"


def test_locating_ride_points_avoids_shuffle_on_large_scan(spark, sample_dir):
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1024"}):
        plan = get_physical_plan(ride_geography.locate_ride_points(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan


def test_small_scan_is_filtered_before_repartitioning(spark, sample_dir):
    scan_df = spark.read.parquet(f"{sample_dir}/ride_messages.parquet")
    plan = get_physical_plan(
        repartition_small_scan(scan_df, up_to_splits_per_core=1).filter(
            "message_id > 5"
        )
    )
    assert re.search(r"(?s)Exchange .*GreaterThan\(message_id,5\)", plan)


def test_labelling_trips_avoids_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        station_rankings.label_trips_with_station_rank(spark, sample_dir)
    )
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan


def test_top_n_applies_window_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(station_rankings.top_routes_per_month(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "query", [fleet.bike_relocations, rides.ride_summaries, rides.meter_audit]
)
def test_block_partitioned_sequence_queries_scan_input_once(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    result_df.collect()
    assert get_physical_plan(result_df).count("FileScan") == 1


def test_relocations_shuffle_once_by_default_and_skew_handling_preserves_results(
    spark, sample_dir
):
    trips_df = bike_trips(spark, sample_dir)
    relocations_df = fleet.find_relocations(trips_df)
    assert get_physical_plan(relocations_df).count("Exchange") == 1
    median_trips = (
        trips_df.groupBy("bikeid").count().selectExpr("int(median(count))").first()[0]
    )
    assert_same_rows(
        fleet.find_relocations(trips_df, trips_per_task=median_trips).collect(),
        relocations_df.collect(),
    )


def test_duplicate_detection_drops_payload_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(revenue.double_counted_revenue(spark, sample_dir))
    post_shuffle, _, pre_shuffle = plan.rpartition("Exchange hashpartitioning")
    assert "payload" not in post_shuffle + "".join(pre_shuffle.splitlines()[:2])


def test_track_repair_window_passes_share_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(rides.repair_ride_tracks(spark, sample_dir))
    plan_above_first_scan = plan.split("Scan ExistingRDD")[0]
    assert plan_above_first_scan.count(" Window ") == 2
    assert plan_above_first_scan.count(" Exchange ") == 1
