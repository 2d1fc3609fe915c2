"""UTC date and time helpers. Results are independent of the session and host time zones."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, a cheaper grouping key than its label."""
    return F.trunc(utc_day(instant), "month")


def utc_year(instant: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(utc_day(instant))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(instant) / HOUR_SECONDS), F.lit(24)).cast(
        "int"
    )


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a date's month index, which increases by one each month across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date or datetime, returning null for other formats and invalid dates.

    The date and time are separated by a space or ``T``. Seconds, fractional seconds and the offset
    are optional. A time without an offset is interpreted as UTC.
    """
    time_padding = F.substr(F.lit(" 00:00:00"), F.length(text) - len("yyyy-MM-dd") + 1)
    with_utc_offset = F.concat(text, time_padding, F.lit("Z"))
    with_seconds = F.regexp_replace(text, r"^(.{10}[ T]\d\d:\d\d)(?!:)", "$1:00")
    normalized = F.when(text.rlike(rf"^{_DATE}(?:{_TIME})?\z"), with_utc_offset).when(
        text.rlike(rf"^{_DATE}{_TIME}{_OFFSET}\z"), with_seconds
    )
    return normalized.try_cast("timestamp")


def format_timestamp(instant: Column | str) -> Column:
    """An instant in UTC with six fraction digits, as in ``2021-03-08T09:05:00.250000Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")
    fraction = F.lpad(
        F.pmod(F.unix_micros(instant), F.lit(1_000_000)).cast("string"), 6, "0"
    )
    return F.concat(
        F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("."), fraction, F.lit("Z")
    )
