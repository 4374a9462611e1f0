"""Instants, local days and time windows, independent of the session time zone.

Receive instants are epoch milliseconds (``BIGINT``). Local wall time is computed as
``TIMESTAMP_NTZ`` with ``convert_timezone``, whose result never depends on
``spark.sql.session.timeZone``; local midnights follow each zone's own rules on that date,
daylight-saving changes included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def integer_ms(internal_date: Column) -> Column:
    """Epoch milliseconds from their decimal text; null unless the text is a decimal integer."""
    return F.when(internal_date.rlike(r"^[+-]?[0-9]+\z"), internal_date.try_cast("bigint"))


def utc_wall(ms: Column) -> Column:
    """UTC wall-clock time of an epoch-millisecond instant, as TIMESTAMP_NTZ."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def wall_to_ms(wall: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_diff("MILLISECOND", _epoch(), wall)


def local_wall(ms: Column, tz: Column) -> Column:
    """Local wall-clock time of an instant in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), tz, utc_wall(ms))


def local_day(ms: Column, tz: Column) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return local_wall(ms, tz).cast("date")


def utc_day(ms: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return utc_wall(ms).cast("date")


def local_midnight_ms(day: Column, tz: Column) -> Column:
    """Instant of the local midnight that starts ``day`` in zone ``tz``."""
    return wall_to_ms(F.convert_timezone(tz, F.lit("UTC"), day.cast("timestamp_ntz")))


def iso_local(ms: Column, tz: Column) -> Column:
    """ISO 8601 text of an instant in zone ``tz``, as ``datetime.isoformat`` writes it.

    ``YYYY-MM-DDTHH:MM:SS``, then ``.ffffff`` only when the fraction is non-zero, then a
    numeric offset ``+HH:MM`` (``+HH:MM:SS`` for second offsets), never ``Z``.
    """
    wall = local_wall(ms, tz)
    offset = F.timestamp_diff("SECOND", utc_wall(ms), wall)
    magnitude = F.abs(offset)
    frac_ms = F.pmod(ms, F.lit(1000))
    body = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(wall),
        F.month(wall),
        F.dayofmonth(wall),
        F.hour(wall),
        F.minute(wall),
        F.second(wall),
    )
    fraction = F.when(frac_ms != 0, F.format_string(".%06d", frac_ms * 1000)).otherwise(F.lit(""))
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    hhmm = F.format_string("%02d:%02d", F.floor(magnitude / 3600), F.floor(F.pmod(magnitude, F.lit(3600)) / 60))
    seconds = F.when(F.pmod(magnitude, F.lit(60)) != 0, F.format_string(":%02d", F.pmod(magnitude, F.lit(60)))).otherwise(F.lit(""))
    return F.concat(body, fraction, sign, hhmm, seconds)


def lookback_start_ms(reference_ms: Column, tz: Column, days: Column) -> Column:
    """Local midnight ``days`` days before the reference instant's local day (inclusive bound)."""
    return local_midnight_ms(F.date_sub(local_day(reference_ms, tz), days), tz)


def range_start_ms(date_from: Column, tz: Column) -> Column:
    """Local midnight starting ``date_from``; null when it is null."""
    return local_midnight_ms(date_from, tz)


def range_end_ms(date_to: Column, tz: Column) -> Column:
    """Local midnight after ``date_to`` (exclusive bound); null when it is null."""
    return local_midnight_ms(F.date_add(date_to, 1), tz)


#: Extended (2026-04-20T09:00:00+03:00) or basic (20260420T090000+0300) form; minutes, seconds,
#: fraction and the offset's minutes and seconds may be missing. Groups: date, hour, minute, second,
#: fraction, offset hour with sign, offset minute, offset second.
_ISO_WITH_OFFSET = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})[T ]([0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.,]([0-9]+))?)?)?"
    r"(?:([+-][0-9]{2})(?::?([0-9]{2})(?::?([0-9]{2})(?:[.][0-9]+)?)?)?|Z)\z"
)


def parse_iso_instant(text: Column) -> Column:
    """Instant of ISO 8601 text that carries an offset; null when it lacks one or does not parse.

    An upper-case ``Z`` means UTC; a lower-case ``z`` or a missing offset is rejected before
    parsing, because Spark would otherwise read the wall time in the session zone. Fractions are
    cut to microseconds.
    """
    day = F.replace(F.regexp_extract(text, _ISO_WITH_OFFSET, 1), F.lit("-"), F.lit(""))

    def part(group: int, missing: str) -> Column:
        found = F.regexp_extract(text, _ISO_WITH_OFFSET, group)
        return F.when(found == "", F.lit(missing)).otherwise(found)

    written = F.concat(
        F.substring(day, 1, 4), F.lit("-"), F.substring(day, 5, 2), F.lit("-"), F.substring(day, 7, 2),
        F.lit("T"), part(2, "00"), F.lit(":"), part(3, "00"), F.lit(":"), part(4, "00"),
        F.lit("."), F.substring(part(5, "0"), 1, 6), part(6, "+00"), F.lit(":"), part(7, "00"),
        F.lit(":"), part(8, "00"),
    )
    return F.when(text.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(written))
