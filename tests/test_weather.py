import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadcast.operators import weather as W

OBS = ("station_id bigint, time string, temp double, dwpt double, rhum double, prcp double, "
       "snow double, wdir double, wspd double, pres double, coco double")


def obs_row(station, time, temp, **kw):
    """A made-up weather report; unnamed measures take fixed values."""
    vals = {"dwpt": 1.0, "rhum": 50.0, "prcp": 0.0, "snow": None, "wdir": 10.0, "wspd": 3.0,
            "pres": 1010.0, "coco": None}
    vals.update(kw)
    return (station, time, temp, vals["dwpt"], vals["rhum"], vals["prcp"], vals["snow"],
            vals["wdir"], vals["wspd"], vals["pres"], vals["coco"])


def test_flags_thresholds_inclusive_and_missing_is_zero(spark):
    temps = [30.0, 29.9, -5.0, -4.9, None, float("nan")]
    df = spark.createDataFrame([obs_row(1, f"2018-01-01 0{i}:00:00", t) for i, t in enumerate(temps)], OBS)
    got = [(r["is_extreme_heat"], r["is_extreme_cold"]) for r in W.weather_flags(df).orderBy("ts").collect()]
    assert got == [(1, 0), (0, 0), (0, 1), (0, 0), (0, 0), (0, 0)]


def test_station_features_turn_nan_into_null(spark):
    df = spark.createDataFrame([obs_row(1, "2018-01-01 00:00:00", float("nan")),
                                obs_row(1, "bad", 3.0)], OBS)
    rows = W.station_weather_features(df).collect()
    assert len(rows) == 1 and rows[0]["temperature"] is None


def test_conform_defaults_absent_measures(spark):
    df = spark.createDataFrame([obs_row(1, "2018-01-01 00:00:00", 5.0, snow=None)], OBS)
    feats = W.station_weather_features(df)
    row = W.conform_weather(feats, present=["dwpt", "snow"]).first()
    assert row["temperature"] == 0.0 and row["dew_point"] == 1.0 and row["snow_depth"] is None
    assert row["pressure"] == 0.0 and row["is_extreme_heat"] == 0.0


def test_join_zero_fills_and_keeps_repeated_reports(spark):
    load = spark.createDataFrame([(1, dt.datetime(2018, 1, 1, h), 10.0) for h in range(3)],
                                 "series_id bigint, ts timestamp_ntz, y double")
    assignment = spark.createDataFrame([(1, 7)], "series_id bigint, station_id bigint")
    obs = spark.createDataFrame([obs_row(7, "2018-01-01 01:00:00", 5.0),
                                 obs_row(7, "2018-01-01 01:00:00", 6.0),
                                 obs_row(7, "2018-01-01 02:00:00-06:00", None, pres=None)], OBS)
    out = W.join_weather(load, assignment, W.station_weather_features(obs)).orderBy("ts", "temperature").collect()
    assert len(out) == 4
    assert all(out[0][c] == 0.0 for c in ["temperature", "pressure", "is_extreme_cold"])
    assert [r["temperature"] for r in out[1:3]] == [5.0, 6.0]
    assert out[3]["temperature"] == 0.0 and out[3]["pressure"] == 0.0 and out[3]["dew_point"] == 1.0


def test_weather_for_location_fails_when_period_is_empty(spark):
    assignment = spark.createDataFrame([(1, 7)], "series_id bigint, station_id bigint")
    obs = spark.createDataFrame([obs_row(7, "2017-01-01 01:00:00", 5.0)], OBS)
    with pytest.raises(ValueError):
        W.weather_for_location(assignment, obs)


def test_dedupe_keeps_smallest_with_null_lowest(spark):
    obs = spark.createDataFrame([obs_row(7, "2018-01-01 01:00:00", 5.0),
                                 obs_row(7, "2018-01-01 01:00:00", None),
                                 obs_row(7, "2018-01-01 01:00:00-05:00", 4.0)], OBS)
    rows = W.dedupe_weather(W.station_weather_features(obs)).collect()
    assert len(rows) == 1 and rows[0]["temperature"] is None


def test_duplicate_hours_counts_rows_and_distinct_rows(spark):
    obs = spark.createDataFrame([obs_row(7, "2018-01-01 01:00:00", 5.0)] * 2
                                + [obs_row(7, "2018-01-01 01:00:00", 6.0), obs_row(7, "2018-01-01 02:00:00", 6.0)], OBS)
    rows = W.duplicate_hours(obs).collect()
    assert [(r["n_rows"], r["n_distinct"]) for r in rows] == [(3, 2)]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("cell", [None, 0.002, 0.05])
def test_nearest_station_equals_brute_force(spark, cell):
    rnd = random.Random(7)
    stations = [(i, rnd.uniform(25, 50), rnd.uniform(-125, -65)) for i in range(1, 120)]
    # Two stations at the same place make an exact tie; the lower id must win.
    stations += [(500, 40.0, -90.0), (499, 40.0, -90.0)]
    points = [(i, rnd.uniform(20, 55), rnd.uniform(-130, -60)) for i in range(200)]
    points += [(1000, 40.0, -90.0), (1001, None, -90.0), (1002, -89.9, 179.9)]
    s_df = spark.createDataFrame(stations, "station_id bigint, lat double, lon double")
    p_df = spark.createDataFrame(points, "series_id bigint, lat double, lon double")
    got = {r["series_id"]: (r["station_id"], r["distance_km"])
           for r in W.nearest_station(p_df, s_df, cell=cell).collect()}
    assert 1001 not in got and len(got) == len(points) - 1
    for sid, lat, lon in points:
        if lat is None:
            continue
        best = min((_haversine(lat, lon, a, b), st) for st, a, b in stations)
        assert got[sid][0] == best[1], (sid, got[sid], best)
        assert np.isclose(got[sid][1], best[0], rtol=1e-9, atol=1e-9)
    assert got[1000][0] == 499


def test_absent_measures_default_to_zero_except_temperature(spark):
    df = spark.createDataFrame([(1, "2018-01-01 00:00:00", 2.0)], "station_id bigint, time string, dwpt double")
    row = W.station_weather_features(df).first()
    assert row["temperature"] is None and row["dew_point"] == 2.0
    assert all(row[c] == 0.0 for c in ["relative_humidity", "precipitation", "snow_depth", "wind_speed", "pressure"])
    assert (row["is_extreme_heat"], row["is_extreme_cold"]) == (0, 0)


def test_date_column_when_time_is_absent(spark):
    df = spark.createDataFrame([(1, "2018-01-01 03:00:00", 31.0)], "station_id bigint, date string, temp double")
    row = W.station_weather_features(df).first()
    assert row["ts"] == dt.datetime(2018, 1, 1, 3) and row["is_extreme_heat"] == 1
