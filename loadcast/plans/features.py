"""Feature jobs over the clean load series of a date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loadcast.operators import cleaning as C
from loadcast.operators import features as FE
from loadcast.operators.refresh import REFRESH, affected_features, store_features
from loadcast.operators.upsert import append_changes, find_changes, latest_number
from loadcast.plans.load import CLEAN_LOAD_CTES, FEED_TIME, clean_series, feed_target, series_in_range
from loadcast.schema import DEFAULT_END, DEFAULT_START, LABEL, SERIES, TS, VALUE
from loadcast.sources.tables import read_table, scratch_path


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts and the weekend flag of every clean hour."""
    return FE.add_calendar(clean_series(spark, data_dir)).select(
        SERIES, TS, "date", "hour", "dayofweek", "month", "is_weekend")


def lag_features(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                 end_date=DEFAULT_END) -> DataFrame:
    """Each clean hour in range with the load 1, 24 and 168 rows earlier in its series."""
    rows = series_in_range(spark, data_dir, start_date, end_date)
    return FE.add_lags(rows).select(SERIES, TS, VALUE, "lag_1", "lag_24", "lag_168")


def rolling_means(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                  end_date=DEFAULT_END) -> DataFrame:
    """Each clean hour in range with the mean load of the previous 24 and 168 rows of its series."""
    rows = series_in_range(spark, data_dir, start_date, end_date)
    return FE.add_rolling_means(rows).select(SERIES, TS, VALUE, "roll_mean_24", "roll_mean_168")


def next_step_label(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                    end_date=DEFAULT_END) -> DataFrame:
    """Each clean hour in range with its label: the load of the next row of its series."""
    rows = series_in_range(spark, data_dir, start_date, end_date)
    return FE.add_label(rows).select(SERIES, TS, VALUE, LABEL)


def base_features(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                  end_date=DEFAULT_END, block_rows: int | None = None, clean_path: str | None = None) -> DataFrame:
    """Calendar, lag, rolling-mean and label columns of every clean hour in range.

    The range is applied before the windows, so history before start_date is
    never used. ``clean_path`` names a stored clean table to read instead of the feed. With ``block_rows`` the windows run per block of rows instead
    of per series (for series too long for one task); the result is the same.
    """
    rows = series_in_range(spark, data_dir, start_date, end_date, clean_path)
    if block_rows:
        return FE.add_base_features_blocked(rows, block_rows=block_rows)
    return FE.add_base_features(rows)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-hour runs of every clean series: where outages shift row-based features."""
    return FE.series_gaps(clean_series(spark, data_dir))


def hourly_gap_fill(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                    end_date=DEFAULT_END) -> DataFrame:
    """Each series on an unbroken hourly grid, gaps carrying the last load, with lags in true hours."""
    filled = FE.fill_hours(series_in_range(spark, data_dir, start_date, end_date))
    return FE.add_lags(filled).select(SERIES, TS, VALUE, "is_filled", "lag_1", "lag_24", "lag_168")


def feature_refresh(spark: SparkSession, data_dir: str, cut: dt.datetime = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc),
                    start_date=DEFAULT_START, end_date=DEFAULT_END, work_dir: str | None = None,
                    n_buckets: int = 16) -> DataFrame:
    """Update a stored feature table after a batch of late, corrected and new readings; return the rows affected.

    The clean and feature tables under ``work_dir`` are first built from readings received before
    ``cut``, unless they are there already; all later readings are the batch. Repeating it affects no row.
    """
    work = work_dir or scratch_path(spark, "feature_refresh")
    feed, before = read_table(spark, data_dir, "load_readings"), C.merge_cut("received_at", cut)
    stored = latest_number(spark, f"{work}/features", REFRESH)
    for part in (feed.where(~before),) if stored else (feed.where(before), feed.where(~before)):
        batch = C.drop_invalid_readings(C.coerce_load(part, FEED_TIME, feed_target(feed)))
        changes = find_changes(spark, f"{work}/clean", batch, n_buckets=n_buckets)
        rows = store_features(f"{work}/features", affected_features(spark, f"{work}/clean", changes, start_date, end_date))
        append_changes(spark, f"{work}/clean", changes)
    return rows


# ---------------------------------------------------------------- reference SQL (DuckDB)
# DuckDB numbers Sunday 0, so 1 is added to match Spark's 1 (Sunday) to 7 (Saturday).

BASE_FEATURES_CTES = CLEAN_LOAD_CTES + """,
feats AS (
  SELECT series_id, ts, y, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
         CAST(dayofweek(ts) + 1 AS INTEGER) AS dayofweek, CAST(month(ts) AS INTEGER) AS month,
         CAST(CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         lag(y, 1) OVER (PARTITION BY series_id ORDER BY ts) AS lag_1,
         lag(y, 24) OVER (PARTITION BY series_id ORDER BY ts) AS lag_24,
         lag(y, 168) OVER (PARTITION BY series_id ORDER BY ts) AS lag_168,
         avg(y) OVER (PARTITION BY series_id ORDER BY ts
                      ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS roll_mean_24,
         avg(y) OVER (PARTITION BY series_id ORDER BY ts
                      ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS roll_mean_168,
         lead(y, 1) OVER (PARTITION BY series_id ORDER BY ts) AS label
  FROM inrange)
"""

CALENDAR_FEATURES_SQL = CLEAN_LOAD_CTES + """
SELECT series_id, ts, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS dayofweek, CAST(month(ts) AS INTEGER) AS month,
       CAST(CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM clean"""
LAG_FEATURES_SQL = BASE_FEATURES_CTES + "SELECT series_id, ts, y, lag_1, lag_24, lag_168 FROM feats"
ROLLING_MEANS_SQL = BASE_FEATURES_CTES + "SELECT series_id, ts, y, roll_mean_24, roll_mean_168 FROM feats"
NEXT_STEP_LABEL_SQL = BASE_FEATURES_CTES + "SELECT series_id, ts, y, label FROM feats"
BASE_FEATURES_SQL = BASE_FEATURES_CTES + "SELECT * FROM feats"
SERIES_GAPS_SQL = CLEAN_LOAD_CTES + """,
steps AS (SELECT series_id, ts, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS prev FROM clean)
SELECT series_id, prev + INTERVAL 1 HOUR AS gap_start, ts - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, ts) - 1 AS BIGINT) AS missing_hours
FROM steps WHERE prev IS NOT NULL AND date_diff('hour', prev, ts) > 1"""
HOURLY_GAP_FILL_SQL = CLEAN_LOAD_CTES + """,
hourly AS (SELECT * FROM inrange WHERE ts = date_trunc('hour', ts)),
grid AS (SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM hourly GROUP BY series_id),
filled AS (
  SELECT g.series_id, g.ts, h.ts IS NULL AS is_filled,
         last_value(h.y IGNORE NULLS) OVER (PARTITION BY g.series_id ORDER BY g.ts) AS y
  FROM grid g LEFT JOIN hourly h ON g.series_id = h.series_id AND g.ts = h.ts)
SELECT series_id, ts, y, is_filled, lag(y, 1) OVER w AS lag_1, lag(y, 24) OVER w AS lag_24, lag(y, 168) OVER w AS lag_168
FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts)"""
FEATURE_REFRESH_SQL = BASE_FEATURES_CTES + """,
old AS (
  SELECT c.series_id, c.ts, min(c.y) AS y FROM coerced c SEMI JOIN inrange i ON c.series_id = i.series_id AND c.ts = i.ts
  WHERE c.y IS NOT NULL AND NOT isnan(c.y) AND c.received_at < TIMESTAMPTZ '2018-07-01 00:00:00+00' GROUP BY ALL),
marked AS (
  SELECT f.*, o.y IS NULL AS is_new, max(CASE WHEN o.y IS NULL OR f.y < o.y THEN 1 ELSE 0 END) OVER (
    PARTITION BY f.series_id ORDER BY f.ts ROWS BETWEEN 168 PRECEDING AND 1 FOLLOWING) AS affected
  FROM feats f LEFT JOIN old o ON f.series_id = o.series_id AND f.ts = o.ts)
SELECT series_id, ts, CASE WHEN is_new THEN 'new' ELSE 'updated' END AS change, * EXCLUDE (series_id, ts, is_new, affected)
FROM marked WHERE affected = 1"""
