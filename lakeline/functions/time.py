"""Time expressions: ISO rendering, landing names and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six fraction digits, no zone: the text form of every run and fetch time.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso_text(ts: Column) -> Column:
    """Render a timestamp as ISO 8601 text with six fraction digits."""
    return F.date_format(ts, ISO_FORMAT)


def landing_key(prefix: str, ts: Column) -> Column:
    """A landing batch name: the prefix followed by the time to the second."""
    return F.concat(F.lit(prefix), F.date_format(ts, "yyyyMMdd_HHmmss"))


def landing_label(prefix: str, ts) -> str:
    """Python-side ``landing_key`` of one batch time, identical to the column form."""
    return prefix + ts.strftime("%Y%m%d_%H%M%S")


def hour_of(ts: Column) -> Column:
    """Start of the whole hour of a zone-less timestamp, computed without any time zone."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp (an instant) as the zone-less UTC wall-clock time, whatever the session zone."""
    epoch = F.lit("1970-01-01T00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), epoch)


def month_of(d: Column) -> Column:
    """First day of the month, typed as a date (``trunc`` keeps the date type)."""
    return F.trunc(d, "month")


def iso_literal(ts) -> str:
    """Python-side ISO text of a run timestamp, identical to ``iso_text``."""
    return ts.strftime("%Y-%m-%dT%H:%M:%S.%f")
