"""Load feed jobs: scan, coerce, validate, de-duplicate, quarantine, merge and slice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import as_date
from loadcast.operators import cleaning as C
from loadcast.operators.upsert import compact, in_quarters, merge_min, read_minimum
from loadcast.schema import DEFAULT_END, DEFAULT_START, SERIES, TS, VALUE
from loadcast.sources.tables import read_table, scratch_path, table_path
from loadcast.sources.text import find_target_column

FEED_TIME = "datetime"
FEED_METADATA = ("series_id", "area_code", "source_file", "received_at")


def load_feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed as delivered: series_id and the time and load text, every row kept."""
    return read_table(spark, data_dir, "load_readings").select(SERIES, FEED_TIME, "load_mw")


def feed_target(feed: DataFrame) -> str:
    """The feed's load column; ValueError unless there is a time column and exactly one load column."""
    return find_target_column(feed.columns, FEED_TIME, FEED_METADATA)


def coerced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its time text as wall-clock ts and its load text as y; null where unparseable."""
    feed = read_table(spark, data_dir, "load_readings")
    return C.coerce_load(feed, FEED_TIME, feed_target(feed))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced readings with a valid time and a numeric load (zero and negative loads stay)."""
    return C.drop_invalid_readings(coerced_readings(spark, data_dir))


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (series_id, ts) with the smallest valid load."""
    feed = read_table(spark, data_dir, "load_readings")
    return C.clean_load(feed, FEED_TIME, feed_target(feed))


def series_in_range(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                    end_date=DEFAULT_END, clean_path: str | None = None) -> DataFrame:
    """Clean rows from start_date 00:00:00 through end_date 23:59:59.

    With ``clean_path`` they come from the clean table that merges or a stream keep there, of which
    only the range's quarters are read, instead of from the raw feed.
    """
    if clean_path:
        stored = read_minimum(spark, clean_path, only=in_quarters(as_date(start_date), as_date(end_date)))
        return C.date_range_filter(stored, start_date, end_date)
    feed = read_table(spark, data_dir, "load_readings")
    return C.clean_load_in_range(feed, start_date, end_date, FEED_TIME, feed_target(feed))


def load_rejects(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the readings that cleaning drops, with a reason, to a quarantine table."""
    feed = read_table(spark, data_dir, "load_readings")
    rejects = C.load_rejects(feed, FEED_TIME, feed_target(feed)).select(
        SERIES, FEED_TIME, "load_mw", "source_file", "received_at", "reason")
    path = output_path or scratch_path(spark, "load_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def implausible_loads(spark: SparkSession, data_dir: str, factor: float = 3.0,
                      output_path: str | None = None) -> DataFrame:
    """Write clean loads far outside their series' usual range, with a reason, to a quarantine table."""
    path = output_path or scratch_path(spark, "implausible_loads")
    C.implausible_loads(clean_series(spark, data_dir), factor).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_clean_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean the whole feed into one hourly series per series_id and write it, sorted.

    The table is range-partitioned and sorted by (series_id, ts), so each file
    holds whole, ordered runs of series. Raises ValueError, and writes nothing, unless the
    delivered feed has a time column and exactly one load column.
    """
    feed_target(spark.read.parquet(table_path(data_dir, "load_readings")))
    clean = clean_series(spark, data_dir)
    path = output_path or scratch_path(spark, "load_clean")
    clean.orderBy(SERIES, TS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_clean_week(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """The last ``n`` clean rows of every series (rows, not hours)."""
    return C.latest_rows(clean_series(spark, data_dir), [SERIES], n)


def load_merge_batch(spark: SparkSession, data_dir: str,
                     cut: dt.datetime = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc),
                     table_path: str | None = None, n_buckets: int = 16) -> DataFrame:
    """Upsert the readings received from ``cut`` on into the table cleaned from those before it.

    The stored table is first built from readings received before ``cut``; the
    rest arrive as one batch and are merged by key, keeping the smaller load. Then its files are
    merged too, so a plain read gives one row for each key.
    """
    feed = read_table(spark, data_dir, "load_readings")
    target = feed_target(feed)
    before = C.merge_cut("received_at", cut)
    path = table_path or scratch_path(spark, "load_merge")
    for part in (feed.where(before), feed.where(~before)):
        batch = C.drop_invalid_readings(C.coerce_load(part, FEED_TIME, target))
        merge_min(spark, path, batch, n_buckets=n_buckets)
    return spark.read.parquet(compact(spark, path)).select(SERIES, TS, VALUE)


def area_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summed clean load of each balancing area and hour, with the number of series in the sum.

    Hours that a series lacks add nothing, so a drop can be told from a missing series.
    """
    areas = read_table(spark, data_dir, "load_series").select(SERIES, "area_code")
    return (clean_series(spark, data_dir).join(areas, SERIES).groupBy("area_code", TS)
            .agg(F.sum(VALUE).alias("load_mw"), F.count("*").alias("n_series")))


def peak_hour_shares(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` days of highest load of each balancing area and year, and every series' share in their peaks.

    Capacity charges are billed by such hours. A day's peak is its hour of greatest total load, the
    earliest of equal ones. Totals are compared to six decimals, so the order of summing doesn't
    decide. The loads are stored once and read twice: for the totals, and for the series at the peaks.
    """
    areas = read_table(spark, data_dir, "load_series").select(SERIES, "area_code")
    path = scratch_path(spark, "area_loads")
    clean_series(spark, data_dir).join(areas, SERIES).write.parquet(path)
    loads = spark.read.parquet(path)
    totals = loads.groupBy("area_code", TS).agg(F.sum(VALUE).alias("area_load_mw"))
    highest = F.min(F.struct((-F.round("area_load_mw", 6)).alias("order"), TS, "area_load_mw"))
    days = totals.groupBy("area_code", F.to_date(TS).alias("day")).agg(highest.alias("peak")).select("area_code", "peak.*")
    in_year = Window.partitionBy("area_code", F.year(TS)).orderBy("order", TS)
    peaks = days.select("area_code", F.year(TS).alias("year"), F.row_number().over(in_year).alias("rank"), TS,
                        "area_load_mw").where(F.col("rank") <= n)
    share = F.when(F.col("area_load_mw") != 0, F.col(VALUE) / F.col("area_load_mw"))
    return peaks.join(loads, ["area_code", TS]).select(
        "area_code", "year", "rank", TS, SERIES, "area_load_mw", VALUE, share.alias("share"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Views named after the tables. The CTEs below restate the cleaning rules in SQL:
# a time parses when it is date, ' ' or 'T', clock, and an optional UTC offset;
# a load parses when it is 'NaN' or a plain decimal number after trimming.

CLEAN_LOAD_CTES = r"""
WITH coerced AS (
  SELECT series_id, datetime, load_mw, source_file, received_at,
         CASE WHEN regexp_matches(trim(datetime),
                   '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:?\d{2}|Z)?$')
              THEN try_strptime(replace(substr(trim(datetime), 1, 19), 'T', ' '),
                                '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_replace(load_mw, '^\s+|\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_matches(regexp_replace(load_mw, '^\s+|\s+$', '', 'g'),
                   '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
              THEN TRY_CAST(regexp_replace(load_mw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS y
  FROM load_readings),
valid AS (SELECT series_id, ts, y FROM coerced
          WHERE ts IS NOT NULL AND y IS NOT NULL AND NOT isnan(y)),
clean AS (SELECT series_id, ts, min(y) AS y FROM valid GROUP BY series_id, ts),
inrange AS (SELECT series_id, ts, y FROM clean
            WHERE ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-08-03 23:59:59')
"""

LOAD_FEED_SCAN_SQL = "SELECT series_id, datetime, load_mw FROM load_readings"
COERCED_READINGS_SQL = CLEAN_LOAD_CTES + "SELECT series_id, ts, y FROM coerced"
VALID_READINGS_SQL = CLEAN_LOAD_CTES + "SELECT series_id, ts, y FROM valid"
CLEAN_SERIES_SQL = CLEAN_LOAD_CTES + "SELECT series_id, ts, y FROM clean"
SERIES_IN_RANGE_SQL = CLEAN_LOAD_CTES + "SELECT series_id, ts, y FROM inrange"
LOAD_REJECTS_SQL = CLEAN_LOAD_CTES + """
SELECT series_id, datetime, load_mw, source_file, received_at,
       CASE WHEN ts IS NULL THEN 'bad_datetime' ELSE 'bad_load' END AS reason
FROM coerced WHERE ts IS NULL OR y IS NULL OR isnan(y)"""
LATEST_CLEAN_WEEK_SQL = CLEAN_LOAD_CTES + """
SELECT series_id, ts, y FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM clean)
WHERE rn <= 168"""
AREA_LOAD_TOTALS_SQL = CLEAN_LOAD_CTES + """
SELECT area_code, ts, sum(y) AS load_mw, count(*) AS n_series
FROM clean JOIN load_series USING (series_id) GROUP BY area_code, ts"""
PEAK_HOUR_SHARES_SQL = CLEAN_LOAD_CTES + """,
loads AS (SELECT area_code, ts, series_id, y FROM clean JOIN load_series USING (series_id)),
totals AS (SELECT area_code, ts, sum(y) AS total FROM loads GROUP BY area_code, ts),
hours AS (SELECT *, row_number() OVER (PARTITION BY area_code, CAST(ts AS DATE) ORDER BY round(total, 6) DESC, ts) AS r
          FROM totals),
peaks AS (SELECT area_code, ts, total, row_number() OVER (PARTITION BY area_code, year(ts)
                                                          ORDER BY round(total, 6) DESC, ts) AS rank
          FROM hours WHERE r = 1)
SELECT area_code, year(ts) AS year, rank, ts, series_id, total AS area_load_mw, y,
       CASE WHEN total <> 0 THEN y / total END AS share
FROM peaks JOIN loads USING (area_code, ts) WHERE rank <= 5"""
IMPLAUSIBLE_LOADS_SQL = CLEAN_LOAD_CTES + """,
leveled AS (SELECT *, quantile_cont(y, 0.5) OVER (PARTITION BY series_id, CAST(ts AS DATE)) AS level FROM clean),
limits AS (
  SELECT series_id, dayofweek(ts) AS d, hour(ts) AS h, quantile_cont(y / level, 0.25) AS q1, quantile_cont(y / level, 0.75) AS q3
  FROM leveled WHERE level > 0 GROUP BY ALL),
judged AS (
  SELECT l.series_id, l.ts, l.y, level, CASE WHEN level > 0 THEN (q1 - 3 * (q3 - q1)) * level END AS lower,
         CASE WHEN level > 0 THEN (q3 + 3 * (q3 - q1)) * level END AS upper
  FROM leveled l LEFT JOIN limits q ON l.series_id = q.series_id AND dayofweek(l.ts) = d AND hour(l.ts) = h)
SELECT series_id, ts, y, lower, upper,
       CASE WHEN level > 0 AND y > upper THEN 'too_high' ELSE 'too_low' END AS reason
FROM judged WHERE NOT level > 0 OR y < lower - 1e-9 * level OR y > upper + 1e-9 * level"""
