"""Calendar parts of a wall-clock timestamp and inclusive bounds of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: str = "ts") -> dict[str, Column]:
    """date, hour 0-23, dayofweek 1 (Sunday) to 7 (Saturday), month 1-12, is_weekend 0/1.

    All are computed on the naive wall clock, so the session zone plays no part.
    """
    t = F.col(ts)
    dow = F.dayofweek(t)
    return {
        "date": F.to_date(t),
        "hour": F.hour(t),
        "dayofweek": dow,
        "month": F.month(t),
        "is_weekend": dow.isin(1, 7).cast("int"),
    }


def as_date(d) -> dt.date:
    """A date from a date, a datetime or ISO text such as '2018-01-01'."""
    if isinstance(d, dt.datetime):
        return d.date()
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def day_bounds(start_date, end_date) -> tuple[dt.datetime, dt.datetime]:
    """From start_date 00:00:00 through end_date 23:59:59, both inclusive."""
    lo = dt.datetime.combine(as_date(start_date), dt.time(0, 0, 0))
    hi = dt.datetime.combine(as_date(end_date), dt.time(23, 59, 59))
    return lo, hi


def hour_bounds(start_date, end_date) -> tuple[dt.datetime, dt.datetime]:
    """Hourly request bounds: start_date 00:00 through end_date 23:00, both inclusive."""
    lo = dt.datetime.combine(as_date(start_date), dt.time(0, 0, 0))
    hi = dt.datetime.combine(as_date(end_date), dt.time(23, 0, 0))
    return lo, hi


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def between_ntz(ts: str, lo: dt.datetime, hi: dt.datetime) -> Column:
    return F.col(ts).between(ntz_literal(lo), ntz_literal(hi))


def convert_wall_clock(ts: Column | str, from_zone: Column | str, to_zone: Column | str) -> Column:
    """Move a wall-clock ``timestamp_ntz`` from one IANA zone to another.

    For joining feeds whose clocks differ (for example UTC weather with local
    load). Converting from UTC into a zone with daylight saving repeats an hour
    in autumn, so convert before de-duplicating. Zones may be columns, such as a
    series' ``tz_name``.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    src = F.lit(from_zone) if isinstance(from_zone, str) else from_zone
    dst = F.lit(to_zone) if isinstance(to_zone, str) else to_zone
    return F.convert_timezone(src, dst, ts)
