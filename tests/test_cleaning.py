import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.functions.parse import load_value, wall_clock
from loadcast.operators import cleaning as C
from loadcast.sources.text import find_target_column

# Feed rows in these tests are made up, junk text included on purpose.
FEED = "series_id bigint, datetime string, load_mw string"


def test_valid_reading_beats_invalid_and_smallest_wins(spark):
    feed = spark.createDataFrame(
        [(1, "2018-01-01 00:00:00", v) for v in ["n/a", "NaN", "7", " 5 "]], FEED)
    out = C.clean_load(feed).collect()
    assert [(r["ts"], r["y"]) for r in out] == [(dt.datetime(2018, 1, 1), 5.0)]


def test_time_text_forms(spark):
    texts = ["2018-07-01 12:00:00-05:00", "2018-07-01T12:00:00", "2018-02-30 00:00:00",
             "0000-00-00 00:00:00", "", "N/A", "yesterday", None, "2018-03-11 02:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got == [dt.datetime(2018, 7, 1, 12), dt.datetime(2018, 7, 1, 12), None, None, None,
                   None, None, None, dt.datetime(2018, 3, 11, 2)]


def test_wall_clock_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = spark.createDataFrame([("2018-03-11 02:00:00",)], "t string")
        assert df.select(wall_clock("t")).first()[0] == dt.datetime(2018, 3, 11, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_load_text_forms(spark):
    texts = [" 12.5 ", "NaN", "", "-", "n/a", "ERR", None, "-3", "0", "1d", "\t7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(load_value("t")).collect()]
    assert got[0] == 12.5 and got[1] != got[1]
    assert got[2:7] == [None] * 5
    assert got[7:] == [-3.0, 0.0, None, 7.0]


def test_rejects_and_valid_rows_count_all_input(spark):
    feed = spark.createDataFrame(
        [(1, "junk", "5", "f", dt.datetime(2018, 1, 1)), (1, "2018-01-01 00:00:00", "ERR", "f", dt.datetime(2018, 1, 1)),
         (1, "junk", "ERR", "f", dt.datetime(2018, 1, 1)), (1, "2018-01-01 00:00:00", "4", "f", dt.datetime(2018, 1, 1)),
         (1, "2018-01-01 00:00:00", "3", "f", dt.datetime(2018, 1, 1))],
        "series_id bigint, datetime string, load_mw string, source_file string, received_at timestamp")
    rejects = C.load_rejects(feed).select("reason").collect()
    assert sorted(r[0] for r in rejects) == ["bad_datetime", "bad_datetime", "bad_load"]
    assert C.drop_invalid_readings(C.coerce_load(feed)).count() + len(rejects) == 5


def test_target_column_discovery():
    assert find_target_column(["Datetime", "COMED_MW"]) == "COMED_MW"
    for cols in (["time", "x"], ["Datetime"], ["Datetime", "a", "b"]):
        with pytest.raises(ValueError):
            find_target_column(cols)


def test_clean_is_independent_of_order_and_partitioning(spark):
    rows = [(i % 3, f"2018-01-01 {i % 24:02d}:00:00", str(i)) for i in range(300)]
    a = C.clean_load(spark.createDataFrame(rows, FEED))
    b = C.clean_load(spark.createDataFrame(list(reversed(rows)), FEED).repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())


def test_text_prefilter_keeps_every_reading_in_range(spark):
    # Made-up readings around both ends of the range, in every accepted text form.
    texts = ["2017-12-31 23:59:59", "2018-01-01 00:00:00", " 2018-01-01 00:00:00", "\t2018-01-05T03:00:00",
             "2018-03-01 12:00:00+02:00", "2018-08-03 23:59:59", "2018-08-03T23:00:00Z",
             " 2018-08-04 00:00:00", "2018-08-04 00:00:00", "2019-01-01 00:00:00", "18-01-01 00:00:00",
             "", "n/a", None, "\n2018-02-02 02:00:00 "]
    feed = spark.createDataFrame([(1 + i % 2, t, str(i)) for i, t in enumerate(texts)], FEED)
    for start, end in [("2018-01-01", "2018-08-03"), ("2018-01-05", "2018-01-05"),
                       ("2018-08-04", "2030-12-31")]:
        plain = C.date_range_filter(C.clean_load(feed), start, end)
        near = C.clean_load_in_range(feed, start, end)
        assert sorted(near.collect()) == sorted(plain.collect())
    assert C.clean_load_in_range(feed).count() == 7


def test_bounds_of_the_range_do_not_parse_times_again(spark):
    feed = spark.createDataFrame([(1, "2018-01-01 00:00:00", "1")], FEED)
    plan = C.clean_load_in_range(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("as timestamp_ntz") <= 2  # for the test that it parses, and for its value


def test_wall_clock_takes_the_whole_text(spark):
    # Made-up times followed by other characters, or with digits of another script.
    texts = ["2018-01-01 00:00:00\u0085", "2018-01-01 00:00:00\u2028", "2018-01-01 00:00:00Z\nx", "2018-01-01 00:00:00+05:300",
             "2018-01-01 00:00:0\u0661", "x2018-01-01 00:00:00", "+2018-1-01 00:00:00", "2018-01-01 00:00:5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(wall_clock("t")).collect()] == [None] * len(texts)
