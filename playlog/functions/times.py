"""Time parsing and calendar fields, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instants as the API sends them: date, 'T', time, an optional
# fraction, then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_instant(text: Column) -> Column:
    """Timestamp of ISO-8601 text; NULL for NULL, empty or any other text."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_INSTANT_FORMAT)))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated toward the past."""
    return F.unix_millis(ts)


def local_micros(ts: Column, tz: str = "UTC") -> Column:
    """Microseconds of the wall-clock time of ``ts`` in ``tz``, counted as UTC."""
    if tz.upper() == "UTC":
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in ``tz``; does not depend on the session zone."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def year_of(ts: Column, tz: str = "UTC") -> Column:
    return F.year(local_date(ts, tz))


def month_of(ts: Column, tz: str = "UTC") -> Column:
    return F.month(local_date(ts, tz))


def hour_of(ts: Column, tz: str = "UTC") -> Column:
    return F.floor(F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def iso_weekday_of(ts: Column, tz: str = "UTC") -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(local_date(ts, tz)) + 1).cast("int")
