"""Weather jobs: report parsing, station features, station assignment and the load join."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadcast.functions.calendar import as_date, between_ntz, hour_bounds
from loadcast.operators import weather as W
from loadcast.plans.load import CLEAN_LOAD_CTES, clean_series, series_in_range
from loadcast.schema import (DEFAULT_END, DEFAULT_START, FLAGS, MEASURE_NAMES, MEASURES, SERIES,
                             STATION, TS, VALUE, WEATHER_FEATURES)
from loadcast.sources.tables import read_reports, read_table, scratch_path
from loadcast.sources.text import read_text_table, write_text_table
from pyspark.sql import types as T


def parse_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather report's station, raw time text and parsed wall-clock ts."""
    return W.parse_report_time(read_reports(spark, data_dir))


def weather_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather reports with a parsed ts and canonical measure names; unused columns dropped."""
    return W.normalize_weather(read_reports(spark, data_dir))


def weather_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme-heat and extreme-cold flags of every weather report."""
    return W.weather_flags(read_reports(spark, data_dir))


def station_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly features of every parseable weather report, per station."""
    return W.station_weather_features(read_reports(spark, data_dir))


def station_features_within(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Station features of the reports that may fall in the date range (pre-filtered on raw text)."""
    obs = W.reports_within(read_reports(spark, data_dir), start_date, end_date)
    return W.station_weather_features(obs)


def weather_conform(spark: SparkSession, data_dir: str,
                    present: Sequence[str] = tuple(MEASURE_NAMES)) -> DataFrame:
    """Station features in the fixed nine-column training schema; absent measures are 0.0."""
    return W.conform_weather(station_weather_features(spark, data_dir), present)


def weather_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station hours with more than one report, which would repeat training rows."""
    return W.duplicate_hours(read_reports(spark, data_dir))


def weather_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station features reduced to one row per station and hour (the smallest report)."""
    return W.dedupe_weather(station_weather_features(spark, data_dir))


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located series' nearest weather station by great-circle distance."""
    return W.nearest_station(read_table(spark, data_dir, "load_series"),
                             read_table(spark, data_dir, "weather_stations"))


def weather_for_location(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Raw hourly reports of each series' nearest station within the date range."""
    return W.weather_for_location(nearest_station(spark, data_dir),
                                  read_reports(spark, data_dir), start_date, end_date)


def weather_feature_job(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END, output_path: str | None = None) -> DataFrame:
    """Hourly features of each located series' nearest station, written with a header row.

    Raises ValueError when no report falls in the range. Returns the written
    rows read back with their declared schema.
    """
    feats = W.weather_features_for(nearest_station(spark, data_dir),
                                   station_features_within(spark, data_dir, start_date, end_date),
                                   start_date, end_date)
    path = output_path or scratch_path(spark, "weather_features")
    write_text_table(feats, path)
    schema = T.StructType([T.StructField(SERIES, T.LongType()), T.StructField(TS, T.TimestampNTZType())]
                          + [T.StructField(c, T.DoubleType()) for c in MEASURES]
                          + [T.StructField(c, T.IntegerType()) for c in FLAGS])
    return read_text_table(spark, path, schema)


def weather_features_roundtrip(spark: SparkSession, data_dir: str,
                               output_path: str | None = None) -> DataFrame:
    """Station features written as header-carrying text and read back for training.

    Measures and flags return as doubles; empty fields return as null.
    """
    path = output_path or scratch_path(spark, "station_features")
    write_text_table(station_weather_features(spark, data_dir), path)
    schema = T.StructType([T.StructField(STATION, T.LongType()), T.StructField(TS, T.TimestampNTZType())]
                          + [T.StructField(c, T.DoubleType()) for c in WEATHER_FEATURES])
    return read_text_table(spark, path, schema)


def weather_join(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                 end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours in range with their series' station weather; zero where missing."""
    load = series_in_range(spark, data_dir, start_date, end_date)
    return W.join_weather(load.select(SERIES, TS, VALUE), nearest_station(spark, data_dir),
                          station_features_within(spark, data_dir, start_date, end_date),
                          start_date, end_date)


def weather_absent(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                   end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours in range with all-zero weather columns (no weather source)."""
    load = series_in_range(spark, data_dir, start_date, end_date)
    return W.absent_weather(load.select(SERIES, TS, VALUE))


def weather_join_one_location(spark: SparkSession, data_dir: str, lat: float = 41.8781, lon: float = -87.6298,
                              start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours of all series with the weather of one location, matched on time alone.

    The weather is that of the nearest station with a report in the period; ValueError if none has.
    """
    lo, hi = hour_bounds(start_date, end_date)
    reports = station_features_within(spark, data_dir, start_date, end_date).where(between_ntz(TS, lo, hi))
    stations = read_table(spark, data_dir, "weather_stations").join(reports.select(STATION), STATION, "left_semi")
    place = spark.range(1).select(F.col("id").alias(SERIES), F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))
    nearest = W.nearest_station(place, stations).first()
    if nearest is None:
        raise ValueError(f"no station reports between {lo} and {hi}")
    load = series_in_range(spark, data_dir, start_date, end_date).select(SERIES, TS, VALUE)
    return W.join_weather(load, None, reports.where(F.col(STATION) == nearest[STATION]), start_date, end_date)


def zone_converted_join(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours with their nearest border station's weather at the same instant.

    These stations may keep another time zone than the series, so both clocks are turned into UTC.
    """
    series, stations = (read_table(spark, data_dir, t) for t in ("load_series", "border_stations"))
    load = series_in_range(spark, data_dir, start_date, end_date).select(SERIES, TS, VALUE)
    joined = W.join_weather_by_instant(load, series, W.nearest_station(series, stations),
                                       W.station_weather_features(read_reports(spark, data_dir, "border_obs")), stations)
    return joined.select(SERIES, TS, "ts_utc", VALUE, *WEATHER_FEATURES)


def _days_around(start_date, end_date, days: int = 2) -> tuple[dt.date, dt.date]:
    """The range widened on both sides, for reports on other clocks or of earlier hours."""
    return as_date(start_date) - dt.timedelta(days), as_date(end_date) + dt.timedelta(days)


def weather_join_backup_stations(spark: SparkSession, data_dir: str, k: int = 4, max_km: float = 100.0,
                                 start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours with weather that the next station fills in where the nearest doesn't report.

    The stations of both networks count, at most ``k`` for a series, and none further off than ``max_km``.
    """
    stations = read_table(spark, data_dir, "weather_stations").unionByName(read_table(spark, data_dir, "border_stations"))
    reports = [W.station_weather_features(W.reports_within(read_reports(spark, data_dir, name), *_days_around(start_date, end_date)))
               for name in ("weather_obs", "border_obs")]
    load = series_in_range(spark, data_dir, start_date, end_date).select(SERIES, TS, VALUE)
    return W.join_weather_with_backup(load, read_table(spark, data_dir, "load_series"), stations,
                                      reports[0].unionByName(reports[1]), k, max_km)


def weather_join_last_report(spark: SparkSession, data_dir: str, max_age_hours: float = 3,
                             start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Clean load hours with their station's latest report, if it isn't older than ``max_age_hours``."""
    days = 1 + math.ceil(max_age_hours / 24)
    reports = station_features_within(spark, data_dir, *_days_around(start_date, end_date, days))
    load = series_in_range(spark, data_dir, start_date, end_date).select(SERIES, TS, VALUE)
    return W.join_last_weather(load, nearest_station(spark, data_dir), W.dedupe_weather(reports), max_age_hours)


def load_by_temperature(spark: SparkSession, data_dir: str, degrees: int = 5) -> DataFrame:
    """How load rises in heat and cold: each balancing area's relative load in bands of ``degrees``.

    A load is taken relative to its series' mean at the same hour of day, so neither the size of a
    series nor the time of day matters. Loads are first summed by series, hour of day and band, so
    the means need no second pass over the rows. Hours without a temperature are left out.
    """
    areas = read_table(spark, data_dir, "load_series").select(SERIES, "area_code")
    felt = weather_dedupe(spark, data_dir).where("temperature is not null").select(STATION, TS, "temperature")
    placed = clean_series(spark, data_dir).join(nearest_station(spark, data_dir).select(SERIES, STATION), SERIES)
    band = (F.floor(F.col("temperature") / degrees) * degrees).cast("int")
    sums = (placed.join(felt, [STATION, TS]).groupBy(SERIES, F.hour(TS).alias("hour"), band.alias("band"))
            .agg(F.count("*").alias("n"), F.sum(VALUE).alias("load")))
    same_hour = Window.partitionBy(SERIES, "hour")
    usual = sums.withColumn("mean", F.sum("load").over(same_hour) / F.sum("n").over(same_hour)).where("mean > 0")
    return usual.join(areas, SERIES).groupBy("area_code", "band").agg(
        F.sum("n").alias("n"), F.count_distinct(SERIES).alias("n_series"),
        (F.sum(F.col("load") / F.col("mean")) / F.sum("n")).alias("relative_load"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# NaN compares above every number in DuckDB as in Spark, so the flags test it explicitly.

REPORT_TS = r"""CASE WHEN regexp_matches(trim(time),
                   '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:?\d{2}|Z)?$')
              THEN try_strptime(replace(substr(trim(time), 1, 19), 'T', ' '),
                                '%Y-%m-%d %H:%M:%S') END"""

STATION_FEATURES_CTE = f"""
sf AS (
  SELECT * FROM (
    SELECT station_id, {REPORT_TS} AS ts,
           CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temperature,
           CASE WHEN isnan(dwpt) THEN NULL ELSE dwpt END AS dew_point,
           CASE WHEN isnan(rhum) THEN NULL ELSE rhum END AS relative_humidity,
           CASE WHEN isnan(prcp) THEN NULL ELSE prcp END AS precipitation,
           CASE WHEN isnan(snow) THEN NULL ELSE snow END AS snow_depth,
           CASE WHEN isnan(wspd) THEN NULL ELSE wspd END AS wind_speed,
           CASE WHEN isnan(pres) THEN NULL ELSE pres END AS pressure,
           CASE WHEN temp >= 30 AND NOT isnan(temp) THEN 1 ELSE 0 END AS is_extreme_heat,
           CASE WHEN temp <= -5 AND NOT isnan(temp) THEN 1 ELSE 0 END AS is_extreme_cold
    FROM weather_obs) WHERE ts IS NOT NULL)
"""

NEAREST_STATION_CTE = """
dist AS (
  SELECT s.series_id, w.station_id,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(w.lat) - radians(s.lat)) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(w.lat))
             * pow(sin((radians(w.lon) - radians(s.lon)) / 2), 2)))) AS distance_km
  FROM load_series s, weather_stations w
  WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND w.lat IS NOT NULL AND w.lon IS NOT NULL),
nearest AS (
  SELECT series_id, station_id, distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY distance_km, station_id) AS rn
    FROM dist) WHERE rn = 1)
"""

SERIES_WEATHER_CTE = """
sw AS (
  SELECT n.series_id, sf.* EXCLUDE (station_id) FROM nearest n JOIN sf USING (station_id)
  WHERE sf.ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-08-03 23:00:00')
"""

_W9 = ["temperature", "dew_point", "relative_humidity", "precipitation", "snow_depth",
       "wind_speed", "pressure", "is_extreme_heat", "is_extreme_cold"]

PARSE_WALL_CLOCK_SQL = f"SELECT station_id, time, {REPORT_TS} AS ts FROM weather_obs"
WEATHER_NORMALIZE_SQL = f"""
SELECT station_id, {REPORT_TS} AS ts, temp AS temperature, dwpt AS dew_point,
       rhum AS relative_humidity, prcp AS precipitation, snow AS snow_depth,
       wspd AS wind_speed, pres AS pressure FROM weather_obs"""
WEATHER_FLAGS_SQL = f"""
SELECT station_id, {REPORT_TS} AS ts,
       CASE WHEN temp >= 30 AND NOT isnan(temp) THEN 1 ELSE 0 END AS is_extreme_heat,
       CASE WHEN temp <= -5 AND NOT isnan(temp) THEN 1 ELSE 0 END AS is_extreme_cold
FROM weather_obs"""
STATION_WEATHER_FEATURES_SQL = "WITH " + STATION_FEATURES_CTE + "SELECT * FROM sf"
WEATHER_CONFORM_SQL = "WITH " + STATION_FEATURES_CTE + """
SELECT station_id, ts, temperature, dew_point, relative_humidity, precipitation, snow_depth,
       wind_speed, pressure, CAST(is_extreme_heat AS DOUBLE) AS is_extreme_heat,
       CAST(is_extreme_cold AS DOUBLE) AS is_extreme_cold FROM sf"""
WEATHER_FEATURES_ROUNDTRIP_SQL = WEATHER_CONFORM_SQL
WEATHER_DUPLICATE_HOURS_SQL = f"""
WITH per_row AS (
  SELECT station_id, {REPORT_TS} AS ts, count(*) AS k FROM weather_obs
  WHERE {REPORT_TS} IS NOT NULL
  GROUP BY station_id, time, temp, dwpt, rhum, prcp, snow, wdir, wspd, pres, coco)
SELECT station_id, ts, CAST(sum(k) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct
FROM per_row GROUP BY station_id, ts HAVING sum(k) >= 2"""
WEATHER_DEDUPE_SQL = "WITH " + STATION_FEATURES_CTE + """
SELECT station_id, ts, temperature, dew_point, relative_humidity, precipitation, snow_depth,
       wind_speed, pressure, is_extreme_heat, is_extreme_cold FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, ts
    ORDER BY temperature NULLS FIRST, dew_point NULLS FIRST, relative_humidity NULLS FIRST,
             precipitation NULLS FIRST, snow_depth NULLS FIRST, wind_speed NULLS FIRST,
             pressure NULLS FIRST) AS rn FROM sf) WHERE rn = 1"""
NEAREST_STATION_SQL = "WITH " + NEAREST_STATION_CTE + "SELECT * FROM nearest"
WEATHER_FOR_LOCATION_SQL = "WITH " + NEAREST_STATION_CTE + f"""
SELECT n.series_id, o.station_id, o.ts, o.temp, o.dwpt, o.rhum, o.prcp, o.snow, o.wspd, o.pres
FROM nearest n JOIN (SELECT *, {REPORT_TS} AS ts FROM weather_obs) o USING (station_id)
WHERE o.ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-08-03 23:00:00'"""
WEATHER_FEATURE_JOB_SQL = ("WITH " + STATION_FEATURES_CTE + "," + NEAREST_STATION_CTE + ","
                           + SERIES_WEATHER_CTE + "SELECT * FROM sw")

WEATHER_JOIN_CTES = (CLEAN_LOAD_CTES + "," + STATION_FEATURES_CTE + "," + NEAREST_STATION_CTE
                     + "," + SERIES_WEATHER_CTE)
WEATHER_JOIN_SQL = WEATHER_JOIN_CTES + "SELECT l.series_id, l.ts, l.y, " + ", ".join(
    f"COALESCE(CAST(sw.{c} AS DOUBLE), 0.0) AS {c}" for c in _W9) + """
FROM inrange l LEFT JOIN sw ON l.series_id = sw.series_id AND l.ts = sw.ts"""
WEATHER_ABSENT_SQL = CLEAN_LOAD_CTES + "SELECT series_id, ts, y, " + ", ".join(
    f"0.0 AS {c}" for c in _W9) + " FROM inrange"
WEATHER_JOIN_ONE_LOCATION_SQL = WEATHER_JOIN_CTES + """,
reporting AS (SELECT * FROM sf WHERE ts BETWEEN TIMESTAMP '2018-01-01 00:00:00' AND TIMESTAMP '2018-08-03 23:00:00'),
here AS (
  SELECT station_id FROM weather_stations SEMI JOIN reporting USING (station_id)
  WHERE lat IS NOT NULL AND lon IS NOT NULL
  ORDER BY pow(sin(radians(lat - 41.8781) / 2), 2)
           + cos(radians(lat)) * cos(radians(41.8781)) * pow(sin(radians(lon + 87.6298) / 2), 2), station_id LIMIT 1),
one AS (SELECT * FROM reporting SEMI JOIN here USING (station_id))
SELECT l.series_id, l.ts, l.y, """ + ", ".join(f"COALESCE(CAST(one.{c} AS DOUBLE), 0.0) AS {c}" for c in _W9) + """
FROM inrange l LEFT JOIN one ON l.ts = one.ts"""
LOAD_BY_TEMPERATURE_SQL = WEATHER_JOIN_CTES + """,
deduped AS (""" + WEATHER_DEDUPE_SQL.removeprefix("WITH " + STATION_FEATURES_CTE) + """),
felt AS (
  SELECT c.series_id, c.y, d.temperature, avg(c.y) OVER (PARTITION BY c.series_id, hour(c.ts)) AS mean
  FROM clean c JOIN nearest n ON c.series_id = n.series_id
  JOIN deduped d ON d.station_id = n.station_id AND d.ts = c.ts WHERE d.temperature IS NOT NULL)
SELECT area_code, CAST(5 * floor(temperature / 5) AS INT) AS band, count(*) AS n,
       count(DISTINCT series_id) AS n_series, avg(y / mean) AS relative_load
FROM felt JOIN load_series USING (series_id) WHERE mean > 0 GROUP BY ALL"""
WEATHER_JOIN_LAST_REPORT_SQL = WEATHER_JOIN_CTES + """,
deduped AS (""" + WEATHER_DEDUPE_SQL.removeprefix("WITH " + STATION_FEATURES_CTE) + """),
placed AS (SELECT l.*, n.station_id FROM inrange l LEFT JOIN nearest n USING (series_id)),
latest AS (
  SELECT p.series_id, p.ts, p.y, CASE WHEN p.ts - d.ts <= INTERVAL 3 HOUR THEN d.ts END AS report_ts, """ + ", ".join(
    f"d.{c}" for c in _W9) + """
  FROM placed p ASOF LEFT JOIN deduped d ON p.station_id = d.station_id AND p.ts >= d.ts)
SELECT series_id, ts, y, report_ts, """ + ", ".join(
    f"CASE WHEN report_ts IS NULL THEN 0.0 ELSE COALESCE(CAST({c} AS DOUBLE), 0.0) END AS {c}" for c in _W9) + """
FROM latest"""
