"""Weather where a station has gaps: from the next station, or from its own last report."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from loadcast.operators import weather as W
from loadcast.schema import EARTH_RADIUS_KM, MEASURES, WEATHER_FEATURES

DAY = dt.datetime(2018, 3, 1)
REPORT = "station_id bigint, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES) + \
    ", is_extreme_heat int, is_extreme_cold int"


def km(a, b):
    (p, x), (q, y) = ([math.radians(v) for v in place] for place in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def places(draw, n, lat=45.0, lon=179.9):
    """Made-up points around the date line."""
    return {i: (lat + draw.uniform(-2, 2), (lon + draw.uniform(-2, 2) + 180) % 360 - 180) for i in range(n)}


def table(spark, points, key, zones=("UTC",)):
    rows = [(i, *place, zones[i % len(zones)]) for i, place in points.items()]
    return spark.createDataFrame(rows, f"{key} bigint, lat double, lon double, tz_name string")


def nearest(place, stations, k, limit):
    found = sorted((km(place, other), s) for s, other in stations.items())
    return [s for d, s in found if d <= limit][:k]


def test_stations_around_equals_comparing_all(spark):
    draw = random.Random(1)
    series, stations = places(draw, 30), places(draw, 60)
    stations |= {60: stations[3], 61: (89.99, 10.0)}
    series |= {30: stations[3], 31: (89.99, -170.0), 32: (-60.0, 0.0)}
    for k, limit in ((3, 80.0), (5, 30_000.0)):
        rows = W.stations_around(table(spark, series, "series_id"), table(spark, stations, "station_id"), k, limit).collect()
        found = {i: [r.station_id for r in sorted(rows, key=lambda r: r["rank"]) if r.series_id == i] for i in series}
        assert found == {i: nearest(place, stations, k, limit) for i, place in series.items()}


def test_each_measure_comes_from_the_nearest_station_that_has_it(spark):
    draw = random.Random(2)
    zones, shift = ("UTC", "Asia/Tokyo"), {0: 0, 1: 9}
    series, stations = places(draw, 8), places(draw, 12)
    reports = [(s, DAY + dt.timedelta(hours=h + shift[s % 2]),
                *(draw.choice([None, float(draw.randint(-9, 35))]) for _ in MEASURES), 0, 0)
               for s in stations for h in range(6) if draw.random() < 0.7]
    reports += [(*r[:2], *[None] * 7, 0, 0) for r in reports[:9]]  # second reports, smallest as nulls come first
    load = [(i, DAY + dt.timedelta(hours=h + shift[i % 2]), 1.0) for i in series for h in range(6)] + [(99, DAY, 2.0)]
    unplaced = spark.createDataFrame([(99, None, None, "UTC")], "series_id bigint, lat double, lon double, tz_name string")
    found = W.join_weather_with_backup(
        spark.createDataFrame(load, "series_id bigint, ts timestamp_ntz, y double"),
        table(spark, series, "series_id", zones).union(unplaced), table(spark, stations, "station_id", zones),
        spark.createDataFrame(reports, REPORT), k=4, max_km=150.0).collect()
    by_time = {(r[0], r[1] - dt.timedelta(hours=shift[r[0] % 2])): r[2:9] for r in reports}  # the last one given is kept
    assert len(found) == len(load)
    for row in found:
        around = nearest(series[row.series_id], stations, 4, 150.0) if row.series_id != 99 else []
        at = row.ts - dt.timedelta(hours=shift[row.series_id % 2])
        told = [(s, by_time[s, at]) for s in around if (s, at) in by_time]
        for i, m in enumerate(MEASURES):
            assert row[m] == next((v[i] for _, v in told if v[i] is not None), 0.0)
        source = next((s for s, v in told if v[0] is not None), None)
        assert row.temperature_station_id == source
        assert row.is_extreme_heat == float(source is not None and row.temperature >= 30)
        assert row.is_extreme_cold == float(source is not None and row.temperature <= -5)


def test_last_report_within_its_age_equals_search(spark):
    draw = random.Random(3)
    minutes = {s: sorted(draw.sample(range(0, 60 * 24 * 40, 10), 300)) for s in (1, 2)}
    reports = spark.createDataFrame([(s, DAY + dt.timedelta(minutes=m), float(m)) for s, ms in minutes.items() for m in ms],
                                    "station_id bigint, ts timestamp_ntz, v double")
    times = [(draw.choice([1, 2, 3]), draw.randrange(-300, 60 * 24 * 41, 10)) for _ in range(900)]
    asked = spark.createDataFrame([(s, DAY + dt.timedelta(minutes=m)) for s, m in times * 2],
                                  "station_id bigint, ts timestamp_ntz")
    for hours, stretch in ((3, 5), (1.5, 24), (100, 24)):
        found = {(r.station_id, r.ts): (r.report_ts, r.v) for r in W.last_reports(asked, reports, hours, chunk_hours=stretch).collect()}
        expected = {}
        for s, m in times:
            earlier = [x for x in minutes.get(s, []) if x <= m and m - x <= hours * 60]
            if earlier:
                expected[s, DAY + dt.timedelta(minutes=m)] = (DAY + dt.timedelta(minutes=earlier[-1]), float(earlier[-1]))
        assert found == expected


def test_later_reports_and_older_values_are_not_used(spark):
    reports = spark.createDataFrame([(7, DAY, 5.0, *[1.0] * 6, 0, 0), (7, DAY + dt.timedelta(hours=1), None, *[2.0] * 6, 0, 0),
                                     (7, DAY + dt.timedelta(hours=9), 9.0, *[3.0] * 6, 0, 0)], REPORT)
    load = spark.createDataFrame([(s, DAY + dt.timedelta(hours=h), 1.0) for s in (1, 2) for h in (0, 3, 4, 5)],
                                 "series_id bigint, ts timestamp_ntz, y double")
    assigned = spark.createDataFrame([(1, 7)], "series_id bigint, station_id bigint")
    rows = W.join_last_weather(load, assigned, reports).orderBy("series_id", F.col("ts")).collect()
    assert [r.temperature for r in rows] == [5.0, 0.0, 0.0, 0.0] + [0.0] * 4
    assert [r.dew_point for r in rows] == [1.0, 2.0, 2.0, 0.0] + [0.0] * 4
    assert [r.report_ts is None for r in rows] == [False, False, False, True] + [True] * 4
    assert rows[0].asDict().keys() >= set(WEATHER_FEATURES)
