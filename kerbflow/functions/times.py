"""Date and time expressions for ``timestamp_ntz`` columns, interpreted as UTC.

``date_format``, ``date_trunc`` and casts to ``timestamp`` use the session time zone and shift
timestamps that fall in a daylight saving gap. The expressions in this module avoid both.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Hours of the day in each peak period.
MORNING_PEAK_HOURS = (7, 8)
EVENING_PEAK_HOURS = (17, 18)

_ISO_SECONDS = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_ISO_FRACTION = r"(?:\.\d+)?"


def today() -> datetime:
    """Return the start of the current UTC day as a naive datetime."""
    return datetime.now(UTC).replace(
        hour=0, minute=0, second=0, microsecond=0, tzinfo=None
    )


def time_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware datetimes to UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat()}'")


def window_boundary_literal(dt: datetime, length_seconds: int) -> Column:
    """Build a :func:`time_literal`, requiring ``dt`` to be an epoch-aligned window boundary."""
    if since_epoch(dt) % timedelta(seconds=length_seconds):
        raise ValueError(f"{dt} lies inside a window of {length_seconds} seconds")
    return time_literal(dt)


def since_epoch(dt: datetime) -> timedelta:
    """Return the time from the Unix epoch to ``dt``, treating naive datetimes as UTC."""
    return _to_naive_utc(dt) - datetime(1970, 1, 1)


def _to_naive_utc(dt: datetime) -> datetime:
    return dt if dt.tzinfo is None else dt.astimezone(UTC).replace(tzinfo=None)


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL {count:d} SECONDS")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(19,6)")


def epoch_seconds(time: Column) -> Column:
    """Return the exact number of seconds since the Unix epoch as a decimal."""
    return seconds_between(_epoch(), time)


def to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type required for watermarks."""
    return F.timestamp_seconds(epoch_seconds(time))


def from_instant(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(instant)


def window_start(time: Column, length_seconds: int) -> Column:
    """Return the start of the epoch-aligned window containing ``time``, or null for null input.

    Spark allows only one time window per projection, and none in a filter.
    """
    window = F.window(F.coalesce(time, _epoch()), f"{length_seconds} seconds")
    return F.when(time.isNotNull(), window["start"])


def start_of_day(time: Column) -> Column:
    """Truncate a timestamp or date to midnight."""
    return F.to_date(time).cast("timestamp_ntz")


def shift_years(time: Column, years: int) -> Column:
    """Add ``years`` calendar years, clamping 29 February to the 28th in non-leap years."""
    return time + F.expr(f"INTERVAL {years:d} YEARS")


def in_shifted_week(time: Column, as_of: datetime, years: int) -> Column:
    """Check whether ``time`` plus ``years`` is strictly within the seven days before ``as_of``.

    A predicate on the shifted timestamp cannot be pushed down, and shifting the bounds instead is
    incorrect around 29 February. The exact predicate is therefore combined with a range filter on
    the raw column, padded by a day at each end, that can be pushed down to the scan.
    """
    start = time_literal(as_of - timedelta(days=7))
    end = time_literal(as_of)
    pushdown_filter = time.between(
        shift_years(start, -years) - seconds(DAY),
        shift_years(end, -years) + seconds(DAY),
    )
    shifted = shift_years(time, years)
    return pushdown_filter & (shifted > start) & (shifted < end)


def is_peak_hour(hour: Column) -> Column:
    """Check whether an hour of the day (0 to 23) is in the morning or evening peak."""
    return hour.isin(*MORNING_PEAK_HOURS, *EVENING_PEAK_HOURS)


def peak_period(hour: Column) -> Column:
    """Return 'morning' or 'evening' for a peak hour, otherwise null."""
    return F.when(hour.isin(*MORNING_PEAK_HOURS), "morning").when(
        hour.isin(*EVENING_PEAK_HOURS), "evening"
    )


def iso_time_sql(expr: str, allow_fraction: bool = True) -> str:
    """Build SQL to parse YYYY-MM-DDTHH:MM:SS. Other formats and invalid timestamps yield null."""
    pattern = _ISO_SECONDS + (_ISO_FRACTION if allow_fraction else "") + r"\z"
    return f"if({expr} RLIKE r'{pattern}', try_cast({expr} AS timestamp_ntz), NULL)"


def iso_text(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH:MM:SS, with fractional seconds only if nonzero."""
    return F.replace(time.cast("string"), F.lit(" "), F.lit("T"))


def day_text(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD."""
    return F.to_date(time).cast("string")


def hour_text(time: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDTHH."""
    return F.substring_index(iso_text(time), ":", 1)
