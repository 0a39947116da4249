"""Text-to-timestamp parsing for price feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date, optionally followed by 'T' or a blank and a time of day with optional
# seconds and fraction, optionally followed by a zone (Z or +hh:mm / -hh:mm).
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO 8601 text into ``timestamp_ntz``; anything else becomes NULL.

    Surrounding blanks are ignored.  A zone suffix is dropped and the wall clock kept,
    never converted.  Impossible dates such as 2021-02-30 and day-first dates give NULL.
    """
    s = F.trim(text)
    ok = s.rlike(ISO_PATTERN)
    day = F.regexp_extract(s, ISO_PATTERN, 1)
    clock = F.regexp_extract(s, ISO_PATTERN, 2)
    stamp = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(ok, stamp.try_cast("timestamp_ntz"))


def to_midnight(day: Column) -> Column:
    """A date as a ``timestamp_ntz`` at midnight."""
    return day.cast("timestamp_ntz")


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of a ``timestamp_ntz`` (wall clock, no time zone)."""
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal seconds with the fraction
    return (F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
            + (seconds * 1_000_000).cast("bigint"))


def at_time_of_day(day: Column, micros: int) -> Column:
    """``timestamp_ntz`` of a date plus a fixed wall-clock time of day in microseconds."""
    hours, rest = divmod(micros, 3_600_000_000)
    minutes, rest = divmod(rest, 60_000_000)
    secs = F.lit(rest).cast("decimal(16,6)") / 1_000_000
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                F.lit(hours), F.lit(minutes), secs)
