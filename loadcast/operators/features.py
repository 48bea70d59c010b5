"""Calendar, lag, rolling-mean and label features per series.

All history features count rows, not hours: a missing hour shifts them. Each
series is ordered by ``ts`` inside a window partitioned by the series keys, so
series never mix and the sort and shuffle are per series, not global. All
window expressions of one step share one window specification and Spark runs
them in one Window operator over one sort.

``ts`` is the forecast origin: the label is the load of the next row, and
``y`` itself is not a feature, so ``lag_1`` is two rows before the label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import calendar_columns
from loadcast.schema import LABEL, LAGS, ROLLING_WINDOWS, SERIES, TS, VALUE


def series_window(keys: Sequence[str] = (SERIES,), ts: str = TS):
    return Window.partitionBy(*keys).orderBy(ts)


def add_calendar(df: DataFrame, ts: str = TS) -> DataFrame:
    """date, hour, dayofweek (1 = Sunday), month and is_weekend of the wall clock."""
    return df.withColumns(calendar_columns(ts))


def lag_columns(keys=(SERIES,), lags=LAGS, value: str = VALUE) -> dict[str, Column]:
    w = series_window(keys)
    return {f"lag_{k}": F.lag(value, k).over(w) for k in lags}


def rolling_columns(keys=(SERIES,), windows=ROLLING_WINDOWS, value: str = VALUE) -> dict[str, Column]:
    """Mean of the up to k rows just before each row; null on a series' first row."""
    w = series_window(keys)
    return {f"roll_mean_{k}": F.avg(value).over(w.rowsBetween(-k, -1)) for k in windows}


def label_column(keys=(SERIES,), value: str = VALUE) -> dict[str, Column]:
    """The next row's load; null on a series' last row."""
    return {LABEL: F.lead(value, 1).over(series_window(keys))}


def add_lags(df: DataFrame, keys=(SERIES,), lags=LAGS) -> DataFrame:
    return df.withColumns(lag_columns(keys, lags))


def add_rolling_means(df: DataFrame, keys=(SERIES,), windows=ROLLING_WINDOWS) -> DataFrame:
    return df.withColumns(rolling_columns(keys, windows))


def add_label(df: DataFrame, keys=(SERIES,)) -> DataFrame:
    return df.withColumns(label_column(keys))


def add_base_features(df: DataFrame, keys=(SERIES,), lags=LAGS,
                      windows=ROLLING_WINDOWS) -> DataFrame:
    """Calendar parts, lags, trailing means and the next-step label in one pass.

    Output columns: the input's, then date, hour, dayofweek, month, is_weekend,
    lag_*, roll_mean_*, label.
    """
    cols = {}
    cols.update(calendar_columns(TS))
    cols.update(lag_columns(keys, lags))
    cols.update(rolling_columns(keys, windows))
    cols.update(label_column(keys))
    return df.select(*df.columns, *[c.alias(n) for n, c in cols.items()])


def series_gaps(df: DataFrame, keys=(SERIES,), ts: str = TS) -> DataFrame:
    """Runs of missing hours inside each series: keys, gap_start, gap_end, missing_hours.

    A gap lies between two consecutive rows more than one hour apart; gap_start
    and gap_end are the first and last missing hours. Row-based lags reach back
    ``missing_hours`` further across such a gap.
    """
    prev = F.lag(ts).over(series_window(keys, ts))
    step = F.expr(f"timestampdiff(HOUR, _prev, {ts})")
    return (df.select(*keys, ts, prev.alias("_prev"))
            .where(F.col("_prev").isNotNull())
            .withColumn("_step", step)
            .where(F.col("_step") > 1)
            .select(*keys,
                    (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                    (F.col(ts) - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                    (F.col("_step") - 1).cast("bigint").alias("missing_hours")))


def number_rows(df: DataFrame, keys=(SERIES,), ts: str = TS, col: str = "_rn") -> DataFrame:
    """Adds each row's 0-based position in its series without sorting a series as one unit.

    Rows are counted per series and day (a small table of series x days),
    cumulative offsets of those counts come from a window over days, and the
    position inside a day from a window partitioned by series and day. No task
    ever holds more than one series-day of rows. Timestamps are unique per
    series (as in a clean table).
    """
    day = F.to_date(ts)
    counts = df.groupBy(*keys, day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_day = Window.partitionBy(*keys, "_day").orderBy(ts)
    return (df.withColumn("_day", day).join(offsets, [*keys, "_day"])
            .withColumn(col, F.col("_offset") + F.row_number().over(in_day) - 1)
            .drop("_day", "_offset"))


def add_base_features_blocked(df: DataFrame, keys=(SERIES,), block_rows: int = 100_000,
                              lags=LAGS, windows=ROLLING_WINDOWS) -> DataFrame:
    """:func:`add_base_features` for series too long for one task; same rows and values.

    Rows are numbered (:func:`number_rows`) and cut into blocks of
    ``block_rows`` rows. Each block also receives copies of the rows its
    windows reach outside it: the last ``max(lags, windows)`` rows of the block
    before and the first row of the block after. The overlap is in rows, like
    the features. Windows then run per (series, block) and each block keeps only
    its own rows, so a task holds at most one block plus its overlap.
    """
    history = max(max(lags), max(windows))
    if block_rows <= history:
        raise ValueError(f"block_rows must exceed the longest history of {history} rows")
    numbered = number_rows(df, keys)
    block = F.floor(F.col("_rn") / block_rows)
    pos = F.col("_rn") % block_rows
    copies = F.array(
        F.struct(block.alias("_block"), F.lit(True).alias("_own")),
        F.when(pos >= block_rows - history, F.struct((block + 1).alias("_block"), F.lit(False).alias("_own"))),
        F.when((pos == 0) & (block > 0), F.struct((block - 1).alias("_block"), F.lit(False).alias("_own"))),
    )
    spread = numbered.select("*", F.explode(F.filter(copies, lambda c: c.isNotNull())).alias("_copy"))
    spread = spread.select(*numbered.columns, "_copy._block", "_copy._own")
    w = Window.partitionBy(*keys, "_block").orderBy("_rn")
    cols = dict(calendar_columns(TS))
    cols.update({f"lag_{k}": F.lag(VALUE, k).over(w) for k in lags})
    cols.update({f"roll_mean_{k}": F.avg(VALUE).over(w.rowsBetween(-k, -1)) for k in windows})
    cols[LABEL] = F.lead(VALUE, 1).over(w)
    out = spread.select(*df.columns, "_own", *[c.alias(n) for n, c in cols.items()])
    return out.where(F.col("_own")).drop("_own")


def fill_hours(df: DataFrame, keys=(SERIES,)) -> DataFrame:
    """An unbroken hourly series: keys, ts, y and is_filled.

    Each row is repeated, as filled, for the missing hours up to the series' next row, so only
    earlier values are carried on. Rows off the full hour are left out.
    """
    following = F.lead(TS).over(series_window(keys))
    hours = F.datediff(following, TS) * 24 + F.hour(following) - F.hour(TS)
    return (df.where(F.expr(f"minute({TS}) = 0 AND extract(SECOND FROM {TS}) = 0"))
            .select(*keys, TS, VALUE, F.coalesce(hours, F.lit(1)).alias("_hours"))
            .select(*keys, TS, VALUE, F.explode(F.sequence(F.lit(0), F.col("_hours") - 1)).alias("_step"))
            .select(*keys, (F.col(TS) + F.make_dt_interval(hours="_step")).alias(TS), VALUE,
                    (F.col("_step") > 0).alias("is_filled")))
