"""Time column expressions that never depend on the session time zone.

Wall-clock values are kept as TIMESTAMP_NTZ and converted with both zones
named, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgecast.config import LOCAL_ZONE
from edgecast.functions.text import strip_ws

_OFFSET = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_iso_instant(col: Column) -> Column:
    """Parse ISO-8601 text to an instant; text without an offset is read as UTC.

    Unparseable or empty text gives null.
    """
    text = strip_ws(col)
    date_only = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    with_zone = (
        F.when(text.rlike(_OFFSET), text)
        .when(date_only, F.concat(text, F.lit("T00:00:00Z")))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text != "", F.try_to_timestamp(with_zone))


def ntz_utc_to_instant(col: Column) -> Column:
    """Turn a TIMESTAMP_NTZ holding UTC wall time into an instant (TIMESTAMP)."""
    since_1970 = col - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_1970.cast("interval second").cast("decimal(20,6)"))


def instant_to_local_ntz(col: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of an instant in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _instant_to_utc_ntz(col))


def _instant_to_utc_ntz(col: Column) -> Column:
    """UTC wall time of an instant as TIMESTAMP_NTZ, independent of the session zone."""
    micros = F.unix_micros(col)
    days = F.floor(micros / F.lit(86_400_000_000))
    rem = micros - days * F.lit(86_400_000_000)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hours = F.floor(rem / F.lit(3_600_000_000))
    minutes = F.floor((rem - hours * F.lit(3_600_000_000)) / F.lit(60_000_000))
    micros_left = rem - hours * F.lit(3_600_000_000) - minutes * F.lit(60_000_000)
    seconds = (micros_left.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(16,6)")
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date), hours.cast("int"), minutes.cast("int"), seconds
    )


def local_date(col: Column, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(instant_to_local_ntz(col, zone))


def local_wall_to_instant(wall: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read a TIMESTAMP_NTZ as wall time in ``zone`` and return the instant.

    A wall time that occurs twice (the autumn fall-back hour) gives null. A
    wall time inside the spring gap moves to the end of the gap. Both rules
    assume one-hour shifts on the hour, as in the zones this study uses.
    """
    # Each name below repeats its whole expression for every row, so few are used.
    as_utc = ntz_utc_to_instant(wall)
    utc = F.to_utc_timestamp(as_utc, zone)
    hour = 3_600_000_000
    an_hour_later = F.from_utc_timestamp(F.timestamp_micros(F.unix_micros(utc) + hour), zone)
    gap_end = F.timestamp_micros(F.unix_micros(utc) - F.pmod(F.unix_micros(as_utc), F.lit(hour)))
    return F.when(an_hour_later != as_utc, F.when(F.from_utc_timestamp(utc, zone) == as_utc, utc).otherwise(gap_end))


def parse_schedule_date(col: Column) -> Column:
    """Date from text like 'Tue, Oct 21, 2025' (leading weekday optional)."""
    text = F.regexp_replace(strip_ws(col), r"^[A-Za-z]+,\s*", "")
    return F.try_to_date(text, "MMM d, yyyy")


def parse_clock_time(date: Column, text: Column) -> Column:
    """Wall time (TIMESTAMP_NTZ) from a date and text like '7:30p' or '10:00pm'.

    Empty or unparseable text gives null.
    """
    t = F.lower(strip_ws(text))
    pattern = r"^([0-9]{1,2}):([0-9]{2})([ap])m?$"
    h12 = F.regexp_extract(t, pattern, 1).try_cast("int")
    minute = F.regexp_extract(t, pattern, 2).try_cast("int")
    half = F.regexp_extract(t, pattern, 3)
    valid = t.rlike(pattern) & h12.between(1, 12) & minute.between(0, 59) & date.isNotNull()
    hour = F.pmod(h12, F.lit(12)) + F.when(half == "p", 12).otherwise(0)
    return F.when(
        valid,
        F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, F.lit(0)),
    )


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (instants)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 60e6
