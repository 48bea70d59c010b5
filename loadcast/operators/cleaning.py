"""Cleaning of the raw load feed.

The feed delivers text. Cleaning coerces it (unparseable values become null
rather than errors), drops readings without a valid time or a numeric load,
and keeps one value per series and hour: the smallest valid one. Taking the
minimum makes the result independent of delivery order, of repeats and of
late corrections, and lets Spark combine partial minima on each partition
before the shuffle, so a series with many repeated deliveries shuffles at
most one row per hour and partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import as_date, between_ntz, day_bounds
from loadcast.functions.parse import load_value, strip_text, text_dated_within, wall_clock
from loadcast.schema import DEFAULT_END, DEFAULT_START, SERIES, TS, VALUE


def coerce_load(df: DataFrame, time_col: str = "datetime", value_col: str = "load_mw",
                keys: Sequence[str] = (SERIES,), keep: Sequence[str] = ()) -> DataFrame:
    """Keys, ``ts`` (wall-clock timestamp_ntz) and ``y`` (double); null where text does not parse."""
    return df.select(*keys, wall_clock(time_col).alias(TS), load_value(value_col).alias(VALUE), *keep)


def valid_reading() -> F.Column:
    """A reading is valid when its time parsed and its load is a number (not null, not NaN)."""
    return F.col(TS).isNotNull() & F.col(VALUE).isNotNull() & ~F.isnan(VALUE)


def drop_invalid_readings(df: DataFrame) -> DataFrame:
    """Keep rows with a valid time and a numeric load; zero and negative loads stay."""
    return df.where(valid_reading())


def dedupe_series(df: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """One row per series and hour with the smallest load among valid readings."""
    return df.groupBy(*keys, TS).agg(F.min(VALUE).alias(VALUE))


def clean_load(feed: DataFrame, time_col: str = "datetime", value_col: str = "load_mw",
               keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Coerce, drop invalid readings and keep the smallest valid value per series and hour.

    Equal to ``dedupe_series(drop_invalid_readings(coerce_load(feed)))``. The load
    test is folded into the aggregate (``min`` over numeric values only, then
    hours without one are dropped), so each reading's load is parsed once; only
    the time test runs before the shuffle. The aggregate is two-phase: each task
    first reduces its own readings to one per series and hour, so repeated
    deliveries, however many, shuffle as one row per task.
    """
    rows = coerce_load(feed, time_col, value_col, keys).where(F.col(TS).isNotNull())
    numeric = F.when(~F.isnan(VALUE), F.col(VALUE))
    return (rows.groupBy(*keys, TS).agg(F.min(numeric).alias(VALUE))
            .where(F.col(VALUE).isNotNull()))


def clean_load_in_range(feed: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END,
                        time_col: str = "datetime", value_col: str = "load_mw",
                        keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """``date_range_filter(clean_load(feed))``, reading only the feed's rows near the range.

    The raw time text is tested against the days of the range (see
    ``text_dated_within``), so rows outside it are dropped before their times
    are parsed. Row groups with junk among their times can't be skipped. Without
    the white space around it, a time's text is in range exactly when the time
    is. A filter on the parsed times would parse each of them again for every bound.
    """
    days = as_date(start_date), as_date(end_date)
    near = feed.where(text_dated_within(time_col, *days))
    return clean_load(near.where(text_dated_within(strip_text(F.col(time_col)), *days)), time_col, value_col, keys)


def load_rejects(feed: DataFrame, time_col: str = "datetime",
                 value_col: str = "load_mw") -> DataFrame:
    """Feed rows that cleaning drops, with ``reason`` ``bad_datetime`` or ``bad_load``.

    A bad time wins over a bad load. Rows that lose only to a smaller duplicate
    are valid and are not rejects.
    """
    ts, y = wall_clock(time_col), load_value(value_col)
    reason = F.when(ts.isNull(), F.lit("bad_datetime")).when(
        y.isNull() | F.isnan(y), F.lit("bad_load"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def date_range_filter(df: DataFrame, start_date=DEFAULT_START, end_date=DEFAULT_END,
                      ts: str = TS) -> DataFrame:
    """Rows with ts from start_date 00:00:00 through end_date 23:59:59, both inclusive.

    Applied before any window, so history before start_date is never used.
    The filter is on a plain column and reaches the Parquet scan.
    """
    lo, hi = day_bounds(start_date, end_date)
    return df.where(between_ntz(ts, lo, hi))


def latest_rows(df: DataFrame, partition: Sequence[str], n: int = 168,
                order: Sequence[str] = (TS,)) -> DataFrame:
    """The ``n`` rows with the latest ``order`` values per partition, or all if fewer.

    Rows, not hours, are counted. Ties in the leading order column are broken by
    the remaining ``order`` columns, largest kept. Spark plans this as a
    window group limit, so each task keeps only its own top ``n`` per group
    before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") <= n).drop("_rank"))


def merge_cut(received_at: str = "received_at",
              cut: dt.datetime = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)) -> F.Column:
    """True for rows received before ``cut`` (an absolute instant)."""
    return F.col(received_at) < F.lit(cut)


def implausible_loads(clean: DataFrame, factor: float = 3.0, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Clean loads far outside what their series shows at that hour of the week, with limits and ``reason``.

    A load counts relative to the median of its series and date, so a day that is high as a whole is
    plausible. Its limits lie ``factor`` times the distance of the quartiles beyond them, both taken over
    the same hours of the week of the series. Loads are 'too_low' or 'too_high'. On days without a
    positive median every load is too low, has no limits and counts for no others.

    Rows are dealt to tasks by series and day for the medians, then by series and hour of the week for
    the quartiles. So a task sorts its rows for one of the two at a time, and never needs a whole series.
    """
    by_day = clean.withColumn(
        "_level", F.percentile(VALUE, F.lit(0.5)).over(Window.partitionBy(*keys, F.to_date(TS))))
    share = F.when(F.col("_level") > 0, F.col(VALUE) / F.col("_level"))
    alike = Window.partitionBy(*keys, F.dayofweek(TS), F.hour(TS))
    quartiles = F.percentile("_share", F.array(F.lit(0.25), F.lit(0.75))).over(alike)
    level, low, high = F.col("_level"), F.col("_q")[0], F.col("_q")[1]
    limits = by_day.withColumn("_share", share).withColumn("_q", quartiles).select(
        *keys, TS, VALUE, "_level", F.when(level > 0, (low - factor * (high - low)) * level).alias("lower"),
        F.when(level > 0, (high + factor * (high - low)) * level).alias("upper"))
    slack = 1e-9 * level  # for rounding
    reason = (F.when(~(level > 0) | (F.col(VALUE) < F.col("lower") - slack), "too_low")
              .when(F.col(VALUE) > F.col("upper") + slack, "too_high"))
    return limits.withColumn("reason", reason).where("reason is not null").drop("_level")
