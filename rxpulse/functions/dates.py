"""Date and time expressions.

All stored times are UTC wall-clock values (``TIMESTAMP_NTZ``); the helpers
here never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 with a full date: optional time, optional fraction, optional offset.
_ISO_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
                r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
                r"(Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)?$")


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO-8601 string to a UTC ``TIMESTAMP_NTZ``.

    A string with an offset is converted to UTC; one without an offset is
    taken as UTC already.  Anything without a full date (``''``, ``junk``,
    ``2025``, ``18:27``, ``31/12/2024``) or an impossible date or offset gives NULL.
    """
    s = F.trim(text)
    ok = s.rlike(_ISO_PATTERN)
    date_part = F.regexp_extract(s, _ISO_PATTERN, 1)
    time_part = F.regexp_extract(s, _ISO_PATTERN, 2)
    offset = F.regexp_extract(s, _ISO_PATTERN, 3)
    wall_text = F.when(time_part == "", date_part).otherwise(F.concat_ws(" ", date_part, time_part))
    wall = wall_text.try_cast("timestamp_ntz")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(0)
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(0)
    shift_minutes = sign * (hours * 60 + minutes)
    utc = F.timestamp_add("MINUTE", -shift_minutes, wall)
    return F.when(ok, F.when((offset == "") | (offset == "Z"), wall).otherwise(utc))


def iso_utc_string(ts: Column) -> Column:
    """Render a UTC timestamp as ISO-8601 with an explicit ``+00:00`` offset."""
    return F.when(ts.isNotNull(),
                  F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                           F.when(F.date_format(ts, "SSSSSS") != "000000",
                                  F.concat(F.lit("."), F.date_format(ts, "SSSSSS")))
                           .otherwise(F.lit("")),
                           F.lit("+00:00")))


def week_start(d: Column) -> Column:
    """The Monday on or before date ``d``."""
    return F.trunc(d.cast("date"), "week")


def sunday_week_label(d: Column) -> Column:
    """``YYYY-Www`` for the Monday-based week containing ``d``.

    The label uses the Monday's year and its Sunday-based week number
    (days before the year's first Sunday are week 00), zero-padded.
    """
    m = week_start(d)
    week_no = F.floor((F.dayofyear(m) + 7 - F.dayofweek(m)) / 7).cast("int")
    return F.when(m.isNotNull(), F.format_string("%d-W%02d", F.year(m), week_no))


def day_of_week_sunday0(d: Column) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(d) - 1).cast("int")


def padded_month_name(d: Column) -> Column:
    """English month name right-padded to 9 characters."""
    return F.rpad(F.date_format(d, "MMMM"), 9, " ")


def padded_day_name(d: Column) -> Column:
    """English day name right-padded to 9 characters."""
    return F.rpad(F.date_format(d, "EEEE"), 9, " ")


def season(d: Column) -> Column:
    """Meteorological season of the northern hemisphere."""
    m = F.month(d)
    return (F.when(m.isin(12, 1, 2), "Winter")
            .when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer")
            .otherwise("Fall"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)


def start_of_day(day) -> Column:
    """Midnight (UTC) at the start of a date literal or column."""
    col = day if isinstance(day, Column) else F.lit(day)
    return col.cast("date").cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal for a naive (UTC) datetime, independent of
    the session and machine time zones."""
    if isinstance(value, str):
        text = value
    else:
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
