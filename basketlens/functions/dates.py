"""Calendar helpers that do not depend on the session time zone.

Order times are instants.  Days, months and years here are always those of
the UTC calendar, whatever ``spark.sql.session.timeZone`` says, so a job gives
the same days on every cluster.  All helpers are plain column expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

MICROS_PER_DAY = 86_400_000_000

# Default reporting instant of the registered jobs: start of 2025, UTC.
DEFAULT_AS_OF = _dt.datetime(2025, 1, 1, tzinfo=_dt.timezone.utc)


def resolve_as_of(as_of: _dt.datetime | _dt.date | str | None) -> _dt.datetime:
    """The reporting instant as an aware UTC datetime.

    ``None`` means now, read once, so that one run uses a single clock
    reading.  Naive datetimes and strings are taken as UTC.
    """
    if as_of is None:
        return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    if not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def as_of_micros(as_of: _dt.datetime) -> int:
    """Microseconds since the epoch of an aware datetime."""
    delta = as_of - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def whole_days(micros: Column) -> Column:
    """Microseconds as whole days, rounded down.

    The part of a day goes first: a quotient near the next whole number would
    otherwise round up to it.
    """
    day = F.lit(MICROS_PER_DAY)
    return F.round((micros - F.pmod(micros, day)) / day).cast("long")


def utc_date_of(df: DataFrame, name: str) -> Column:
    """UTC calendar date of a timestamp column (dates pass through).

    A wall-clock timestamp without zone is taken as already in UTC.
    """
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DateType):
        return col
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(col)
    return F.date_from_unix_date(whole_days(F.unix_micros(col)).cast("int"))


def epoch_micros_of(df: DataFrame, name: str) -> Column:
    """Microseconds since the epoch; a date counts as UTC midnight."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DateType):
        return F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY)
    if isinstance(dtype, TimestampNTZType):
        # By its parts: a difference of times would depend on the session's summer time.
        seconds = F.unix_date(F.to_date(col)).cast("long") * 86_400 + F.hour(col) * 3600 + F.minute(col) * 60
        return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return F.unix_micros(col)


def calendar_parts(day: Column) -> dict[str, Column]:
    """Year, month, day, weekday (Sunday is 1) and quarter of a date column."""
    return {
        "order_year": F.year(day),
        "order_month": F.month(day),
        "order_day": F.dayofmonth(day),
        "order_weekday": F.dayofweek(day),
        "order_quarter": F.quarter(day),
    }
