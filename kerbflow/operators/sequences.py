"""Window operations on ordered rows, bucketed so that no key has to fit into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbflow.functions.times import DAY, HOUR, seconds, window_start


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    value: Column,
) -> DataFrame:
    """Add ``previous``: the ``value`` of the preceding row with the same keys.

    ``order`` must have no ties within a key, and ``bucket`` must be non-decreasing in that order.
    Most rows get their lag from within their bucket. Only the first and last row of each bucket go
    through a second window, which spans the whole key.
    """
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    bucketed_df = df.withColumn("_block", bucket).withColumns(
        {
            "previous": F.lag(value).over(bucket_window),
            "_opens": F.lag(F.lit(False), default=True).over(bucket_window),
            "_closes": F.lead(F.lit(False), default=True).over(bucket_window),
        }
    )
    is_boundary = F.col("_opens") | F.col("_closes")
    cross_bucket_lag = F.lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    boundary_df = bucketed_df.filter(is_boundary).withColumn(
        "previous",
        F.when(F.col("_opens"), cross_bucket_lag).otherwise(F.col("previous")),
    )
    return (
        bucketed_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop("_block", "_opens", "_closes")
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order: str, bucket_col: str, value: Column
) -> DataFrame:
    """Add ``before`` and ``after``: the previous and next non-null ``value`` for the same key.

    ``order`` must have no ties within a key, and ``bucket_col`` must be non-decreasing in that
    order. Rows are sorted only within their bucket. Each bucket's first and last value propagate to
    other buckets through a window over one row per bucket, across null runs of any length. ``df``
    is read twice. The result is partitioned by key and bucket, which a second call can reuse.
    """

    def lag_lead_non_null(
        lag_col: str, lead_col: str, window: WindowSpec
    ) -> tuple[Column, Column]:
        lag = F.expr(f"lag({lag_col}) IGNORE NULLS")
        lead = F.expr(f"lead({lead_col}) IGNORE NULLS")
        return lag.over(window), lead.over(window)

    values_df = df.withColumn("_value", value)
    bucket_keys = [*keys, bucket_col]
    non_null_order = F.when(F.col("_value").isNotNull(), F.col(order))
    boundary_df = values_df.groupBy(*bucket_keys).agg(
        F.min_by("_value", non_null_order).alias("first"),
        F.max_by("_value", non_null_order).alias("last"),
    )
    before, after = lag_lead_non_null(
        "last", "first", Window.partitionBy(*keys).orderBy(bucket_col)
    )
    cross_bucket_df = boundary_df.select(
        *bucket_keys, before.alias("_before"), after.alias("_after")
    )
    cross_bucket_df = cross_bucket_df.filter(
        "_before IS NOT NULL OR _after IS NOT NULL"
    )

    before, after = lag_lead_non_null(
        "_value", "_value", Window.partitionBy(*bucket_keys).orderBy(order)
    )
    return (
        values_df.withColumns({"before": before, "after": after})
        .join(cross_bucket_df, bucket_keys, "left")
        .withColumns(
            {name: F.coalesce(name, f"_{name}") for name in ("before", "after")}
        )
        .drop("_value", "_before", "_after")
    )


def with_next_event(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_event: Column,
    value: Column,
    within_seconds: int,
) -> DataFrame:
    """Add ``next_event``: the ``time`` and ``value`` of the key's first event at or after each row.

    This is a forward as-of join with an inclusive tolerance of ``within_seconds``, computed without
    generating row pairs. Timestamps must be unique within a key. Rows are grouped into time buckets
    as long as the tolerance, and every event is replicated into the preceding bucket.
    """
    bucket_seconds = max(within_seconds, 1)
    row_bucket = F.col("_home")
    candidate_event = F.col("_ahead")
    event_buckets = F.array(row_bucket, row_bucket - seconds(bucket_seconds))
    target_buckets = F.when(is_event, event_buckets).otherwise(F.array(row_bucket))
    within_tolerance = candidate_event.time <= F.col(time_col) + seconds(within_seconds)
    descending_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.desc(time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    event = F.when(
        is_event, F.struct(F.col(time_col).alias("time"), value.alias("value"))
    )
    return (
        df.withColumn("_home", window_start(F.col(time_col), bucket_seconds))
        .withColumn("_block", F.explode(target_buckets))
        .withColumn("_ahead", F.last(event, ignorenulls=True).over(descending_window))
        .filter(F.col("_block") == row_bucket)
        .withColumn("next_event", F.when(within_tolerance, candidate_event))
        .drop("_home", "_block", "_ahead")
    )


def aggregate_daily_levels(
    changes: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute the daily net change and peak of a running total.

    The input has one row per key and ``instant``, with its ``change``. The result has one row per
    key and ``day``, with the day's net ``change``, its ``first_instant`` and the totals of
    ``sum_cols``. ``rise`` is the maximum cumulative change since the start of the day, measured
    after each instant, and ``risen_at`` is the first instant at which it was reached.

    Aggregates in two stages, first within each hour and then across the hours of each day.
    """
    instant = F.col("instant")
    change = F.col("change")
    rise = F.col("rise")
    intervals = changes.withColumns(
        {"first_instant": instant, "rise": change, "risen_at": instant}
    )
    preceding_total = running_sum("change", [*keys, "span"], "first_instant") - change
    for interval_seconds in (HOUR, DAY):
        intervals = (
            intervals.withColumn(
                "span", window_start(F.col("first_instant"), interval_seconds)
            )
            .withColumn("rise", rise + preceding_total)
            .groupBy(*keys, "span")
            .agg(
                F.min("first_instant").alias("first_instant"),
                F.max(rise).alias("rise"),
                F.min_by("risen_at", F.struct(-rise, "risen_at")).alias("risen_at"),
                *(F.sum(name).alias(name) for name in ("change", *sum_cols)),
            )
        )
    return intervals.withColumn("day", F.to_date("span")).drop("span")


def running_sum(value_col: str, keys: Sequence[str], order: str) -> Column:
    """Return the cumulative sum of ``value_col`` per key, including the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window)
