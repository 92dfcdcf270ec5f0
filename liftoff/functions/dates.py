"""Date parsing and calendar helpers.

Launch dates arrive as text. Only ISO forms are accepted: ``YYYY-MM-DD`` optionally
followed by ``T`` or one space and ``HH:MM:SS`` with an optional fraction. Anything
else (``DD/MM/YYYY``, ``TBD``, impossible days such as 1969-02-30) becomes null, so a
bad value never fails a job and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from liftoff.functions.text import strip_space

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def parse_iso_timestamp(col: Column) -> Column:
    """Text to TIMESTAMP_NTZ; null unless an ISO date or date-time naming a real instant."""
    s = strip_space(col)
    return F.when(s.rlike(ISO_TIMESTAMP), s.try_cast(TimestampNTZType()))


def parse_iso_date(col: Column) -> Column:
    """Text to DATE; null unless an ISO ``YYYY-MM-DD`` naming a real day."""
    s = strip_space(col)
    return F.when(s.rlike(ISO_DATE), s.try_cast(DateType()))


def month_start(col: Column) -> Column:
    """First day of the calendar month of a date or timestamp."""
    return F.trunc(col, "month")


def year_end(year: Column) -> Column:
    """31 December of a year."""
    return F.make_date(year, F.lit(12), F.lit(31))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), col)


def from_micros(col: Column) -> Column:
    """TIMESTAMP_NTZ from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", col.cast("long"), _epoch())


def days_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds / 86400, as a double."""
    return F.timestamp_diff("MICROSECOND", earlier, later).cast("double") / F.lit(86_400_000_000.0)
