"""Instants: reading ISO-8601 text, UTC days, cutoffs relative to an as-of time.

Every helper here gives the same answer whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO-8601 date or date-time: 'T' or space separator, optional seconds and up to
# six fraction digits, optional zone 'Z', +HH:MM or +HHMM, possibly after one space.
ISO_INSTANT = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?"
    r"(?: ?(Z|[+-]\d{2}:?\d{2}))?\z"
)
# The usual form, which a cast reads as it is.
FULL_INSTANT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})\z"
MICROS_PER_DAY = 86_400_000_000
UTC = dt.timezone.utc


def parse_iso_instant(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; anything else gives null.

    Text without a zone is UTC.  The strict pattern keeps ``try_cast`` from
    reading bare times as today or a bare year as January 1; impossible dates
    such as February 30 give null.
    """
    def group(i: int) -> Column:
        return F.regexp_extract(text, ISO_INSTANT, i)

    def part(i: int) -> Column:
        g = group(i)
        return F.when(g == "", F.lit("00")).otherwise(g)

    zone = group(6)
    zone = (F.when((zone == "") | (zone == "Z"), F.lit("+00:00"))
            .when(F.length(zone) == 5,
                  F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2)))
            .otherwise(zone))
    canonical = F.concat(
        group(1), F.lit("T"), part(2), F.lit(":"), part(3), F.lit(":"), part(4),
        F.lit("."), F.rpad(group(5), 6, "0"), zone)
    return (F.when(text.rlike(FULL_INSTANT), text.try_cast("timestamp"))
            .when(text.rlike(ISO_INSTANT), canonical.try_cast("timestamp")))


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# A mail date: 'Tue, 03 Mar 2026 10:00:00 GMT', or a zone like +0100. The weekday isn't checked.
MAIL_DATE = rf"^(?:[A-Za-z]{{3}}, )?(\d{{1,2}}) ({'|'.join(MONTHS)}) (\d{{4}}) (\d{{2}}:\d{{2}}:\d{{2}}) (GMT|[+-]\d{{4}})\z"


def parse_lenient_instant(text: Column) -> Column:
    """As parse_iso_instant(), and besides 1 to 10 digits as seconds since 1970 and mail dates."""
    def group(i: int) -> Column:
        return F.regexp_extract(text, MAIL_DATE, i)

    month = F.array_position(F.array(*map(F.lit, MONTHS)), group(2)).cast("string")
    zone = F.when(group(5) == "GMT", "+00:00").otherwise(F.concat(F.substring(group(5), 1, 3), F.lit(":"), F.substring(group(5), 4, 2)))
    mail = F.concat(group(3), F.lit("-"), F.lpad(month, 2, "0"), F.lit("-"), F.lpad(group(1), 2, "0"), F.lit("T"), group(4), zone)
    return (F.when(text.rlike(r"^\d{1,10}\z"), F.timestamp_seconds(text.try_cast("long")))
            .when(text.rlike(MAIL_DATE), mail.try_cast("timestamp")).otherwise(parse_iso_instant(text)))


def utc_date(c: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def format_iso_micros(c: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, from the day and the microseconds since its start."""
    micros = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))
    seconds = F.floor(micros / 1_000_000)
    return F.when(c.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06dZ", utc_date(c).cast("string"), F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60, seconds % 60, micros % 1_000_000))


def as_timestamp(value) -> dt.datetime:
    """A timezone-aware UTC datetime from an ISO string, a date or a datetime."""
    if isinstance(value, dt.datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=UTC)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def as_date(value) -> dt.date:
    """The UTC day of an ISO string, a date or a datetime."""
    return as_timestamp(value).date()


def cutoff(as_of, days: int) -> dt.datetime:
    """``as_of - days`` as a UTC datetime."""
    return as_timestamp(as_of) - dt.timedelta(days=days)


def ts_literal(value) -> Column:
    """A timestamp literal for a UTC instant."""
    instant = as_timestamp(value)
    return F.lit(instant.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")).cast("timestamp")


def date_literal(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def iso_micros_text(value) -> str:
    """The text ``yyyy-MM-ddTHH:mm:ss.ffffff`` of a UTC instant, as the lexical hot test uses."""
    return as_timestamp(value).strftime("%Y-%m-%dT%H:%M:%S.%f")


def day_after_latest(df: DataFrame, column: str) -> dt.datetime:
    """Midnight UTC after the newest value of ``column``: the close of the last day.

    The default as-of time of a job over a table of deliveries.  It is one
    aggregate over one column and brings a single value to the driver.
    """
    latest = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()["m"]
    if latest is None:
        raise ValueError(f"cannot derive an as-of time: {column} has no values")
    moment = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=latest)
    day = moment.date() + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def previous_day(as_of) -> dt.date:
    """The UTC day before the day of ``as_of``."""
    return as_timestamp(as_of).date() - dt.timedelta(days=1)


def day_bounds(day) -> tuple[dt.datetime, dt.datetime]:
    """The first and the last microsecond of a UTC day."""
    start = as_timestamp(as_date(day))
    return start, start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
