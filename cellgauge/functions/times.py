"""Timestamp parsing, truncation and formatting. All functions use UTC regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.functions import as_column
from cellgauge.functions.values import all_of

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_REPORT_TIME_PATTERN = r"\A\d\d-\d\d-\d{4} \d\d:\d\d\z"


def iso_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with an offset; return null for other formats and invalid dates."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_TIME_PATTERN), text.try_cast("timestamp"))


def report_time(text: Column | str) -> Column:
    """Parse an export's `MM-dd-yyyy HH:mm` timestamp; return null for other formats and invalid dates."""
    text = as_column(text)
    year = text.substr(7, 4)
    month_and_day = text.substr(1, 5)
    time_of_day = text.substr(12, 5)
    iso_text = F.concat(
        year, F.lit("-"), month_and_day, F.lit("T"), time_of_day, F.lit(":00Z")
    )
    return F.when(text.rlike(_REPORT_TIME_PATTERN), iso_text.try_cast("timestamp"))


def period_seconds(duration: Column | str) -> Column:
    """Parse a `PT<n>S` duration into seconds; return null for other formats."""
    return F.regexp_extract(duration, r"\APT(\d+)S\z", 1).try_cast("int")


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return F.lit(to_utc(dt))


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of complete periods of length `seconds` between the Unix epoch and `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Truncate `timestamp` to the start of its period of length `seconds`."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    return period_start(timestamp, SECONDS_PER_HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(period_index(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether `timestamp` falls on a Saturday or Sunday."""
    return F.weekday(utc_date(timestamp)) >= 5


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add the given number of seconds to `timestamp`."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, floored to an integer."""
    return F.unix_seconds(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def in_range(
    timestamp: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether `timestamp` is in `[start, end)`. Pass None to leave either side unbounded."""
    return _in_half_open_range(timestamp, start and to_utc(start), end and to_utc(end))


def day_in_range(
    day: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether `day` is between the dates of `start` and `end`, inclusive."""
    return _in_half_open_range(
        day,
        start and to_utc(start).date(),
        end and to_utc(end).date() + timedelta(days=1),
    )


def iso_range_pushdown_filter(
    text: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Build a coarse filter on the raw string that keeps every ISO timestamp in the range, regardless of offset.

    Unlike a filter on the parsed timestamp, it can be pushed down to Parquet to skip row groups.
    """
    lower_bound = start and (to_utc(start) - timedelta(days=1)).date().isoformat()
    return _in_half_open_range(
        text, lower_bound, end and (to_utc(end) + timedelta(days=2)).date().isoformat()
    )


def report_time_in_range(
    text: Column | str, start: datetime | None, end: datetime | None
) -> Column:
    """Apply `in_range` to a report timestamp string.

    These strings sort chronologically within a year, which allows Parquet predicate pushdown.
    """
    text, exact_filter = as_column(text), in_range(report_time(text), start, end)
    start_text, end_text = (
        bound and f"{to_utc(bound):%m-%d-%Y %H:%M}" for bound in (start, end)
    )
    if start and end and to_utc(start).year == to_utc(end).year:
        return text.between(start_text, end_text) & exact_filter
    start_filters = (
        [(text >= start_text) | ~text.contains(f"-{to_utc(start).year} ")]
        if start
        else []
    )
    end_filters = (
        [(text <= end_text) | ~text.contains(f"-{to_utc(end).year} ")] if end else []
    )
    return all_of([*start_filters, *end_filters, exact_filter])


def format_report_time(timestamp: Column | str) -> Column:
    """Format `timestamp` as `MM-dd-yyyy HH:mm` for exports."""
    year, month, day, hour, minute, _ = _calendar_fields(timestamp)
    text = F.format_string("%02d-%02d-%04d %02d:%02d", month, day, year, hour, minute)
    return F.when(as_column(timestamp).isNotNull(), text)


def format_filename_timestamp(timestamp: Column | str, separator: str = "_") -> Column:
    """Format `timestamp` as `<yyyyMMdd><separator><HHmmss>` for file names."""
    return F.format_string(
        f"%04d%02d%02d{separator}%02d%02d%02d", *_calendar_fields(timestamp)
    )


def _calendar_fields(timestamp: Column | str) -> tuple[Column, ...]:
    """Return the UTC year, month, day, hour, minute and second.

    Avoids `date_format`, which uses the session time zone and is affected by daylight saving gaps.
    """
    day = utc_date(timestamp)
    seconds = F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY)
    time_fields = (
        F.floor(seconds / SECONDS_PER_HOUR),
        F.floor(seconds % SECONDS_PER_HOUR / SECONDS_PER_MINUTE),
        seconds % SECONDS_PER_MINUTE,
    )
    return F.year(day), F.month(day), F.day(day), *time_fields


def _in_half_open_range(
    value: Column | str, lower: object | None, upper: object | None
) -> Column:
    value = as_column(value)
    return all_of(
        ([value >= lower] if lower else []) + ([value < upper] if upper else [])
    )
