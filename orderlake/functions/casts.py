"""Strict text-to-type conversions.

Spark's own casts accept forms the order rules reject (``'2.0'`` as an
integer, a lenient decoder for dates), so each conversion first checks the
text against an explicit pattern and only then casts.  Anything that does
not match becomes NULL; no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space removed from both ends of uploaded text fields.
WHITE_SPACE = " \t\n\r\f\x0b"

# An optional sign and ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An optional sign, digits, an optional point and fraction, an optional exponent.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss[.fraction].
DATE_TIME_TEXT = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
                  r"(?:[ T]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]+)?))?$")


def trimmed(c: Column) -> Column:
    """Text with surrounding white space removed."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def text_to_int(c: Column) -> Column:
    """Trimmed text holding a signed integer within 32 bits, else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def text_to_double(c: Column) -> Column:
    """Trimmed text holding a plain decimal number (with optional exponent), else NULL."""
    t = trimmed(c)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def text_to_utc_timestamp(c: Column) -> Column:
    """Trimmed ``yyyy-MM-dd[( |T)HH:mm:ss[.f]]`` text as that wall-clock time in UTC.

    Dates that do not exist (``2026-02-30``) or times out of range give NULL.
    """
    t = trimmed(c)

    def part(i: int) -> Column:
        return F.nullif(F.regexp_extract(t, DATE_TIME_TEXT, i), F.lit(""))

    seconds = F.coalesce(part(6).cast("decimal(16,6)"), F.lit(0).cast("decimal(16,6)"))
    ts = F.try_make_timestamp(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        F.coalesce(part(4).cast("int"), F.lit(0)), F.coalesce(part(5).cast("int"), F.lit(0)),
        seconds.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(t.rlike(DATE_TIME_TEXT) & (seconds < 60), ts)


# Zone names under which a wall-clock value and its UTC instant coincide.
_UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Zulu"}


def wall_clock_as_utc(c: Column) -> Column:
    """A ``timestamp_ntz`` wall-clock value read as a UTC instant.

    A cast reads the value in the session time zone, which Spark fixes when
    the plan is analysed; under UTC that is already the answer.  Otherwise
    the instant is built from the value's fields with UTC named, so the
    result never depends on the session time zone.
    """
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark is not None else None
    if zone in _UTC_ZONES:
        return c.cast("timestamp")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def snapshot_time(snapshot_id: Column) -> Column:
    """A 14-digit ``yyyyMMddHHmmss`` snapshot label as a wall-clock timestamp;
    NULL for a label that is not such a time."""
    def part(start: int, length: int) -> Column:
        return F.substring(snapshot_id, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
                                  F.substring(snapshot_id, 13, 2).cast("decimal(8,6)"))
    return F.when(snapshot_id.rlike(r"^[0-9]{14}$") & (F.substring(snapshot_id, 13, 2) < "60"), ts)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
