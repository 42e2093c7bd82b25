"""Timestamp parsing and filters for relative time periods. Unparseable text returns null instead of raising."""

import operator
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    to_date,
    try_element_at,
    try_to_timestamp,
    when,
)

from postroom.functions.text import empty_to_null

TODAY, YESTERDAY, LAST_WEEK = PERIODS = ("today", "yesterday", "last_week")

# RFC 2822 time zone names and their fixed UTC offsets.
ZONE_OFFSETS = {
    "UT": "+0000",
    "UTC": "+0000",
    "GMT": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

# Capture groups: local time and time zone.
_HEADER_DATE_PATTERN = (
    r"\A(?:(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun), +)?"
    r"(\d{1,2} +(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) +(?!0000)\d{4} +\d\d:\d\d(?::\d\d)?)"
    rf"(?: +([+-](?:[01]\d|2[0-3])[0-5]\d|{'|'.join(ZONE_OFFSETS)}))?"
    r"(?: +\(.*\))?\z"
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)?"
_FULL_ISO_PATTERN = rf"\A{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(\.\d+)?{_ISO_ZONE_PATTERN}\z"
# Capture groups: year, month, day, hour, minute, second, fraction and time zone.
_LENIENT_ISO_PATTERN = rf"\A(?!0000)(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?{_ISO_ZONE_PATTERN})?\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(to_utc(dt))


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return to_utc(dt).date()


def start_of_week(dt: datetime) -> date:
    """Return the Monday of the week containing `dt`, in UTC."""
    utc_date = to_utc_date(dt)
    return utc_date - timedelta(days=utc_date.weekday())


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar date with optional time and zone. A plain cast would also accept '2024' or '10:30'."""
    extended_format = regexp_replace(
        text, _LENIENT_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    zero_filled = regexp_replace(extended_format, r"(?<=[T:.])(?!\d)", "00")
    return (
        when(text.rlike(_FULL_ISO_PATTERN), text)
        .when(text.rlike(_LENIENT_ISO_PATTERN), zero_filled)
        .try_cast("timestamp")
    )


def parse_header_date(text: Column) -> Column:
    """Parse a Date header: '[Weekday,] day Month year HH:mm[:ss] [zone] [(comment)]'. The weekday is not validated."""
    local_text = regexp_replace(
        regexp_extract(text, _HEADER_DATE_PATTERN, 1), " +", " "
    )
    local_ts = try_to_timestamp(
        concat(empty_to_null(local_text), lit(" Z")), lit("d MMM yyyy HH:mm[:ss] X")
    )
    zone = regexp_extract(text, _HEADER_DATE_PATTERN, 2)
    offsets = map_from_arrays(lit(list(ZONE_OFFSETS)), lit(list(ZONE_OFFSETS.values())))
    offset_hhmm = coalesce(
        coalesce(try_element_at(offsets, zone), zone).try_cast("int"), lit(0)
    )
    return timestamp_add(
        "MINUTE", -((offset_hhmm / 100).cast("int") * 60 + offset_hhmm % 100), local_ts
    )


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-01-01T23:30:00Z."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ssXXX")


def period_days(as_of: datetime) -> dict[str, date]:
    """Map each single-day period to its UTC date, relative to `as_of`."""
    return {
        TODAY: to_utc_date(as_of),
        YESTERDAY: to_utc_date(as_of) - timedelta(days=1),
    }


def in_period(timestamp: Column, period: str, as_of: datetime) -> Column:
    """Check whether the timestamp is in the period. `LAST_WEEK` is the seven days up to `as_of`, both ends inclusive."""
    if period == LAST_WEEK:
        return timestamp.between(
            timestamp_literal(to_utc(as_of) - timedelta(days=7)),
            timestamp_literal(as_of),
        )
    return to_date(timestamp) == lit(period_days(as_of)[period])


def in_any_period(timestamp: Column, periods: Sequence[str], as_of: datetime) -> Column:
    """Check whether the timestamp is in any of the periods, in a form that supports predicate pushdown."""
    return reduce(
        operator.or_, [in_period(timestamp, period, as_of) for period in periods]
    )
