"""Column expressions for parsing free-text publication dates.

Crawled dates come in many formats, and reports differ in how strictly they parse them. All parsers
are independent of the session time zone and ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_TIME = r"[ T]([01]?\d|2[0-3]):([0-5]?\d)(?::[0-5]?\d(?:\.\d+)?)?"
_UTC_OFFSET = r"([+-])(1[0-8]|0?\d)(?::?([0-5]\d))?"
_PADDING = r"\p{IsWhite_Space}*+"
_LENIENT_DATE_PATTERN = rf"\A{_PADDING}({_YEAR}(?:-\d\d?(?:-\d\d?(?:{_TIME}(?:Z|{_UTC_OFFSET})?)?)?)?){_PADDING}\z"
_MINUTES_PER_DAY = 24 * 60


def year_prefix(text: Column) -> Column:
    """Return the first four characters without validating them as a year."""
    return F.substring(text, 1, 4)


def strict_date(text: Column) -> Column:
    """Parse a valid date in exact ``yyyy-MM-dd`` format, returning null for anything else."""
    return F.when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def repaired_date(text: Column) -> Column:
    """Parse like :func:`strict_date`, but allow a month or day without zero padding."""
    return F.when(text.rlike(rf"\A{_YEAR}-\d\d?-\d\d?\z"), text.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse ``yyyy``, ``yyyy-m`` or ``yyyy-m-d`` with optional time and offset into a UTC date.

    Surrounding whitespace is ignored, a missing month or day defaults to 1, and a time without an
    offset is treated as UTC. Unparseable text returns null.
    """
    local_date = F.regexp_extract(text, _LENIENT_DATE_PATTERN, 1).try_cast("date")

    def extract_group(group: int) -> Column:
        return F.regexp_extract(text, rf"{_TIME}{_UTC_OFFSET}{_PADDING}\z", group)

    def to_minutes(hour: Column, minute: Column) -> Column:
        return hour.try_cast("int") * 60 + F.coalesce(minute.try_cast("int"), F.lit(0))

    offset_sign = F.when(extract_group(3) == "-", -1).otherwise(1)
    utc_minute = to_minutes(
        extract_group(1), extract_group(2)
    ) - offset_sign * to_minutes(extract_group(4), extract_group(5))
    day_shift = F.when(
        text.contains(":"), F.floor(utc_minute / _MINUTES_PER_DAY).cast("int")
    )
    return F.date_add(local_date, F.coalesce(day_shift, F.lit(0)))


def week_start(moment: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the Monday of its week."""
    return F.trunc(moment.cast("date"), "week")


def month_start(moment: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two date or ``timestamp_ntz`` values."""
    micros = F.timestamp_diff(
        "MICROSECOND", start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    )
    return micros / 3.6e9
