from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from kerbflow.functions import times
from tests.support import at


def evaluate_expression(spark, expression, values, data_type="timestamp_ntz"):
    df = spark.createDataFrame([(value,) for value in values], f"t {data_type}")
    return [row[0] for row in df.select(expression(F.col("t"))).collect()]


def add_years(timestamp, years):
    try:
        return timestamp.replace(year=timestamp.year + years)
    except ValueError:
        return timestamp.replace(year=timestamp.year + years, day=28)


@pytest.mark.parametrize(
    ("year", "shift"), [(2016, 6), (2018, 6), (2016, 4), (2020, 1)]
)
def test_in_shifted_week_handles_leap_day(spark, year, shift):
    start_times = [datetime(year, 2, 15) + timedelta(hours=6 * i) for i in range(110)]
    dates = [datetime(year + shift, 2, 26) + timedelta(hours=12 * i) for i in range(26)]

    def build_in_week_flags(ts_col):
        return F.array(
            *(times.in_shifted_week(ts_col, as_of, shift) for as_of in dates)
        )

    assert evaluate_expression(spark, build_in_week_flags, start_times) == [
        [as_of - timedelta(days=7) < add_years(start, shift) < as_of for as_of in dates]
        for start in start_times
    ]


def test_peak_periods_are_start_inclusive_and_end_exclusive(spark):
    times_of_day = "06:59:59 07:00:00 08:59:59 09:00:00 16:59:59 17:00:00 18:59:59 19:00:00".split()
    start_times = [at(f"2016-02-26T{time}") for time in times_of_day]
    periods = evaluate_expression(
        spark, lambda t: times.peak_period(F.hour(t)), start_times
    )
    assert periods == [
        None,
        "morning",
        "morning",
        None,
        None,
        "evening",
        "evening",
        None,
    ]


def test_window_start_rounds_down_and_keeps_nulls(spark):
    values = map(
        at, ["2016-03-13T02:09:59.999999", "2016-03-13T02:10", "1969-12-31T23:59"]
    )
    starts = evaluate_expression(
        spark, lambda t: times.window_start(t, 600), [*values, None]
    )
    assert starts == [
        at("2016-03-13T02:00"),
        at("2016-03-13T02:10"),
        at("1969-12-31T23:50"),
        None,
    ]


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    gap_ts = at("2016-03-13T02:30:00.250000")
    epoch_seconds = gap_ts.replace(tzinfo=timezone.utc).timestamp()
    assert evaluate_expression(spark, times.iso_text, [gap_ts]) == [
        "2016-03-13T02:30:00.25"
    ]
    assert evaluate_expression(spark, times.hour_text, [gap_ts]) == ["2016-03-13T02"]
    assert evaluate_expression(
        spark, lambda t: F.unix_micros(times.to_instant(t)), [gap_ts]
    ) == [epoch_seconds * 1e6]
    assert evaluate_expression(
        spark, lambda t: times.from_instant(times.to_instant(t)), [gap_ts]
    ) == [gap_ts]


def test_timezone_aware_literal_is_converted_to_utc(spark):
    literal = times.time_literal(at("2022-03-04T01:00+01:00"))
    assert spark.range(1).select(literal).first()[0] == at("2022-03-04T00:00")


def test_iso_parsing_accepts_fractional_seconds_only_when_enabled(spark):
    texts = ["2017-10-01T09:16:46", "2017-10-01T09:16:46.5"]
    texts += ["2017-10-01 09:16:46", "2017-02-30T09:16:46"]
    whole_second_ts = at(texts[0])
    fractional_ts = at(texts[1])
    lenient, strict = (
        F.expr(times.iso_time_sql("t", allowed)) for allowed in (True, False)
    )
    assert evaluate_expression(spark, lambda _: lenient, texts, "string") == [
        whole_second_ts,
        fractional_ts,
        None,
        None,
    ]
    assert evaluate_expression(spark, lambda _: strict, texts, "string") == [
        whole_second_ts,
        None,
        None,
        None,
    ]
