"""Compare each deterministic query with an independent reference implementation in DuckDB SQL."""

import pytest

from kerbflow.plans import (
    fleet,
    fleet_sql,
    last_week,
    last_week_sql,
    revenue,
    revenue_sql,
    ride_geography,
    ride_geography_sql,
    rides,
    rides_sql,
    station_network,
    station_network_sql,
    station_rankings,
    station_rankings_sql,
    trip_calendar,
    trip_calendar_sql,
    trip_checks,
    trip_checks_sql,
    trip_cleaning,
    trip_cleaning_sql,
    trip_exports,
    trip_exports_sql,
    trip_geography,
    trip_geography_sql,
)
from kerbflow.session import scoped_settings
from kerbflow.streaming import (
    crossings,
    crossings_sql,
    ingest,
    ingest_sql,
    live_revenue,
    live_revenue_sql,
    live_rides,
    live_rides_sql,
    live_stations,
    live_stations_sql,
    live_trips,
    live_trips_sql,
)
from kerbflow.streaming.replay import MIN_BATCHES_SETTING
from tests.crowded_rows import generate_dense_tables
from tests.support import assert_matches_sql, write_dataset

SQL_BY_QUERY = {
    live_revenue.stream_borough_revenue_5min: live_revenue_sql.BOROUGH_REVENUE,
    live_revenue.stream_revenue_panes: live_revenue_sql.REVENUE_PANES,
    live_revenue.stream_revenue_day_to_date: live_revenue_sql.DAY_TO_DATE_REVENUE,
    live_revenue.stream_sliding_borough_revenue: live_revenue_sql.SLIDING_REVENUE,
    live_rides.stream_ride_sessions: live_rides_sql.RIDE_SESSIONS,
    live_rides.stream_pickup_dropoff_match: live_rides_sql.MATCHED_RIDES,
    live_trips.stream_trips_per_day: live_trips_sql.CLOSED_DAYS,
    live_trips.stream_replayed_average_duration: live_trips_sql.REPLAYED_AVERAGE_DURATION,
    live_stations.merge_daily_station_counts: live_stations_sql.DAILY_STATION_COUNTS,
    live_stations.stream_busiest_stations_2h: live_stations_sql.FINAL_RANKINGS,
    ingest.ingest_ride_messages: ingest_sql.LOADED_MESSAGES,
    ingest.ingest_trip_lines: ingest_sql.LOADED_LINES,
    ingest.ingest_trip_files: ingest_sql.FILE_REPORT,
    last_week.publish_daily_trip_counts: last_week_sql.DAILY_TRIP_COUNTS,
    last_week.publish_peak_hour_busiest_stations: last_week_sql.PEAK_HOUR_BUSIEST_STATIONS,
    last_week.most_popular_station: last_week_sql.MOST_POPULAR_STATION,
    last_week.publish_first_100_recent_trips: last_week_sql.FIRST_RECENT_TRIPS,
    last_week.recent_town_trips: last_week_sql.RECENT_TOWN_TRIPS,
    last_week.backfill_popular_station_by_week: last_week_sql.POPULAR_STATION_BY_WEEK,
    trip_exports.publish_busiest_stations_2h: trip_exports_sql.BUSIEST_STATIONS,
    trip_exports.json_array_trips_per_day: trip_exports_sql.DOCUMENT_TRIPS_PER_DAY,
    trip_exports.json_array_trips_per_hour: trip_exports_sql.DOCUMENT_TRIPS_PER_HOUR,
    trip_exports.parse_trip_start_times: trip_exports_sql.START_TIME_FIELDS,
    trip_checks.earliest_100_trips: trip_checks_sql.EARLIEST_TRIPS,
    trip_checks.observe_trip_scan: trip_checks_sql.TRIP_SCAN_METRICS,
    trip_checks.trip_quality_per_day: trip_checks_sql.DAILY_QUALITY_ISSUES,
    trip_checks.reconcile_trip_export: trip_checks_sql.EXPORT_RECONCILIATION,
    trip_calendar.trips_per_day_sorted: trip_calendar_sql.DAILY_SERIES,
    trip_calendar.average_duration_per_month: trip_calendar_sql.MONTHLY_DURATIONS,
    trip_calendar.peak_time_frames: trip_calendar_sql.BUSIEST_WINDOWS,
    trip_calendar.weekday_hour_profile: trip_calendar_sql.WEEKLY_DEMAND_PROFILE,
    trip_calendar.trip_speed_by_hour: trip_calendar_sql.HOURLY_SPEEDS,
    trip_calendar.trips_under_way_peak: trip_calendar_sql.DAILY_CONCURRENCY_PEAKS,
    trip_calendar.both_systems_per_day: trip_calendar_sql.SYSTEMS_PER_DAY,
    trip_calendar.town_trips_by_subscriber: trip_calendar_sql.PASS_USAGE,
    station_rankings.station_counts_2h: station_rankings_sql.WINDOW_COUNTS,
    station_rankings.station_counts_overall: station_rankings_sql.STATION_SHARES,
    station_rankings.label_trips_with_station_rank: station_rankings_sql.TRIPS_WITH_STATION_RANK,
    station_rankings.peak_top_stations_message_2h: station_rankings_sql.PEAK_WINDOW_MESSAGES,
    station_rankings.top_routes_per_month: station_rankings_sql.MONTHLY_TOP_ROUTES,
    station_rankings.station_week_over_week: station_rankings_sql.WEEKLY_RANK_CHANGES,
    station_rankings.station_name_conflicts: station_rankings_sql.NAME_CONFLICTS,
    fleet.station_outages: fleet_sql.OUTAGES,
    fleet.station_net_flow: fleet_sql.DAILY_FLOWS,
    fleet.bike_relocations: fleet_sql.RELOCATIONS,
    fleet.station_utilization: fleet_sql.DOCK_UTILIZATION,
    trip_geography.borough_trips_per_day: trip_geography_sql.DAILY_DEPARTURES,
    trip_geography.borough_trip_flows: trip_geography_sql.ORIGIN_DESTINATION,
    trip_geography.peak_top_stations_per_borough: trip_geography_sql.TOP_PEAK_STATIONS,
    trip_geography.taxi_and_bike_by_borough_hour: trip_geography_sql.MODES_BY_HOUR,
    ride_geography.load_boundary_rings: ride_geography_sql.BOUNDARY_RINGS,
    ride_geography.locate_ride_points: ride_geography_sql.LOCATED_POINTS,
    ride_geography.unknown_location_cells: ride_geography_sql.UNLOCATED_REVENUE,
    ride_geography.snap_unknown_to_borough: ride_geography_sql.SNAPPED_POSITIONS,
    ride_geography.pickups_near_stations: ride_geography_sql.PICKUPS_BY_STATION,
    ride_geography.pickup_hotspots: ride_geography_sql.HOTSPOTS,
    revenue.backfill_borough_revenue: revenue_sql.BACKFILLED_REVENUE,
    revenue.district_revenue_hourly: revenue_sql.HOURLY_DISTRICT_REVENUE,
    revenue.borough_revenue_rollup: revenue_sql.REVENUE_ROLLUP,
    revenue.borough_revenue_trend: revenue_sql.REVENUE_TREND,
    revenue.late_ride_audit: revenue_sql.LATENESS_AUDIT,
    revenue.revenue_loss_by_allowed_lateness: revenue_sql.LOSS_BY_ALLOWED_LATENESS,
    revenue.double_counted_revenue: revenue_sql.DUPLICATE_REVENUE,
    rides.ride_summaries: rides_sql.RIDE_SUMMARIES,
    rides.ride_borough_flows: rides_sql.FARE_FLOWS,
    rides.meter_audit: rides_sql.INCONSISTENT_RIDES,
    station_network.station_travel_times: station_network_sql.TRAVEL_TIMES,
    trip_cleaning.build_clean_trip_table: trip_cleaning_sql.CLEAN_TRIPS,
    trip_cleaning.build_station_history: trip_cleaning_sql.STATION_VERSIONS,
    rides.repair_ride_tracks: rides_sql.REPAIRED_TRACKS,
    crossings.stream_borough_crossings: crossings_sql.BOROUGH_CROSSINGS,
    live_revenue.maintain_existing_revenue_table: live_revenue_sql.MAINTAINED_REVENUE,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("crowded"), **generate_dense_tables(seed=2)
    )


@pytest.mark.parametrize(
    "query",
    [
        crossings.stream_borough_crossings,
        live_revenue.stream_revenue_panes,
        live_revenue.stream_sliding_borough_revenue,
        live_rides.stream_ride_sessions,
        live_rides.stream_pickup_dropoff_match,
        live_stations.stream_busiest_stations_2h,
        live_trips.stream_trips_per_day,
        fleet.bike_relocations,
        fleet.station_net_flow,
        rides.meter_audit,
        rides.repair_ride_tracks,
        trip_calendar.trips_under_way_peak,
        trip_checks.reconcile_trip_export,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_sql_with_ties_duplicates_and_small_batches(
    spark, crowded_dir, query
):
    with scoped_settings(spark, {MIN_BATCHES_SETTING: "6"}):
        assert_matches_sql(query(spark, crowded_dir), crowded_dir, SQL_BY_QUERY[query])
