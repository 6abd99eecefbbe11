"""Timestamp parsing and arithmetic in UTC, independent of the session time zone.

An *hour number* is the number of whole hours since the Unix epoch (1970-01-01 00:00 UTC).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofyear,
    floor,
    lit,
    make_date,
    pmod,
    replace,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from magnetide.functions.columns import ColumnOrName, as_column
from magnetide.functions.text import null_unless_matches

HOUR_SECONDS = 3600
HOUR_MICROS = 3_600_000_000
YEAR_10000_MICROS = 253_402_300_800_000_000


def hour_number(ts: ColumnOrName) -> Column:
    """Convert ``ts`` to hours since the epoch, rounding down."""
    return floor(unix_seconds(ts) / HOUR_SECONDS)


def ceil_hour_number(ts: ColumnOrName) -> Column:
    """Convert ``ts`` to hours since the epoch, rounding up."""
    return hour_number(timestamp_micros(unix_micros(ts) + (HOUR_MICROS - 1)))


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return timestamp_seconds(as_column(epoch_hour) * HOUR_SECONDS)


def floor_hour(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the hour."""
    return hour_start(hour_number(ts))


def ceil_hour(ts: ColumnOrName) -> Column:
    """Round ``ts`` up to the hour."""
    return hour_start(ceil_hour_number(ts))


def shift_hours(ts: ColumnOrName, hours: Column | int) -> Column:
    """Shift ``ts`` by a whole number of hours."""
    return timestamp_micros(unix_micros(ts) + lit(hours) * HOUR_MICROS)


def add_hours(ts: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add fractional hours to ``ts``, rounding to the nearest microsecond. Results past the year 9999 are null."""
    offset_micros = as_column(hours) * float(HOUR_MICROS)
    micros = unix_micros(ts) + when(
        F.abs(offset_micros) < 2.0 * YEAR_10000_MICROS, floor(offset_micros + 0.5)
    )
    return when(micros < YEAR_10000_MICROS, timestamp_micros(micros))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional hours."""
    return (unix_micros(end) - unix_micros(start)) / float(HOUR_MICROS)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / (24 * HOUR_SECONDS)).cast("int")
    )


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Extract ``year``, ``doy`` (day of year) and ``hour`` from ``ts``."""
    date = utc_date(ts)
    return {
        "year": F.year(date),
        "doy": dayofyear(date),
        "hour": pmod(hour_number(ts), 24).cast("int"),
    }


def from_year_doy_hour(
    year: ColumnOrName, doy: ColumnOrName, hour: ColumnOrName
) -> Column:
    """Build a timestamp from year (1 to 9999), day of year and hour, returning null if any is out of range."""
    year, doy, hour = map(as_column, (year, doy, hour))
    last_day = make_date(when(year.between(1, 9999), year), lit(12), lit(31))
    days_in_year = dayofyear(last_day)
    epoch_day = unix_date(last_day).cast("long") - days_in_year + doy
    return when(
        doy.between(1, days_in_year) & hour.between(0, 23),
        hour_start(epoch_day * 24 + hour),
    )


def from_date_time(date: ColumnOrName, time: ColumnOrName) -> Column:
    """Parse a date and time like ``2024/1/31`` and ``5:06:00`` (zero-padding optional), returning null if invalid."""
    text = null_unless_matches(
        concat(date, lit(" "), time), r"(?!0000)\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?"
    )
    return _parse_utc(replace(text, lit("/"), lit("-")))


def from_iso(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``2011-03-04T05:06:00`` or ``2011-03-04 05:06:00.000``, returning null if invalid."""
    return _parse_utc(
        null_unless_matches(
            text, r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
        )
    )


def _parse_utc(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")
