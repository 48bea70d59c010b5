import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadcast.operators import cleaning as C
from loadcast.operators import features as FE
from loadcast.operators import supervised as S
from loadcast.operators import weather as W
from loadcast.schema import AUGMENTED_FEATURES
from tests.helpers import hourly, ramp


def by_y(df):
    return {r["y"]: r for r in df.collect()}


def test_ramp_lags_means_and_label(spark):
    rows = by_y(FE.add_base_features(ramp(spark)))
    expect = {
        0: (None, None, None, None, None, 1),
        2: (1, None, None, 0.5, 0.5, 3),
        24: (23, 0, None, 11.5, 11.5, 25),
        168: (167, 144, 0, 155.5, 83.5, 169),
        198: (197, 174, 30, 185.5, 113.5, 199),
        199: (198, 175, 31, 186.5, 114.5, None),
    }
    for i, values in expect.items():
        r = rows[float(i)]
        got = (r["lag_1"], r["lag_24"], r["lag_168"], r["roll_mean_24"], r["roll_mean_168"], r["label"])
        assert got == tuple(None if v is None else float(v) for v in values), (i, got)


def test_means_leave_out_missing_loads(spark):
    loads = [None if i % 5 == 2 or 20 <= i < 30 else i * 0.7 for i in range(60)]
    df = spark.createDataFrame([(1, hourly(i), y) for i, y in enumerate(loads)], "series_id bigint, ts timestamp_ntz, y double")
    rows = FE.add_rolling_means(df, windows=(4, 10, 12)).orderBy("ts").collect()
    for i, row in enumerate(rows):
        for k in (4, 10, 12):
            known = [y for y in loads[max(0, i - k):i] if y is not None]
            assert row[f"roll_mean_{k}"] == (pytest.approx(sum(known) / len(known)) if known else None), (i, k)


def test_missing_hour_shifts_rows_not_hours(spark):
    rows = by_y(FE.add_base_features(ramp(spark, skip={100})))
    assert rows[99.0]["label"] == 101.0
    assert rows[101.0]["lag_1"] == 99.0 and rows[101.0]["lag_24"] == 76.0


def test_series_never_mix(spark):
    two = ramp(spark, 30, series_id=1).unionByName(
        ramp(spark, 30, series_id=2).withColumn("y", F.col("y") + 1000))
    rows = FE.add_lags(two).where(F.col("series_id") == 2).orderBy("ts").collect()
    assert rows[0]["lag_1"] is None and rows[1]["lag_1"] == 1000.0


def test_changing_a_value_changes_no_earlier_feature(spark):
    base = FE.add_base_features(ramp(spark, 60)).orderBy("ts").collect()
    changed = ramp(spark, 60).withColumn("y", F.when(F.col("y") == 40, 999.0).otherwise(F.col("y")))
    after = FE.add_base_features(changed).orderBy("ts").collect()
    for a, b in zip(base[:41], after[:41]):
        for c in ["lag_1", "lag_24", "lag_168", "roll_mean_24", "roll_mean_168"]:
            assert a[c] == b[c]


def test_complete_case_rows_and_split_of_the_ramp(spark):
    rows = S.supervised_table(W.absent_weather(FE.add_base_features(ramp(spark))), AUGMENTED_FEATURES)
    assert rows.count() == 31
    split = S.chronological_split(rows, 0.2)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 24, "test": 7}


def test_split_boundaries(spark):
    for n, ratio, train, test in [(1, 0.2, 1, 0), (6, 0.2, 4, 2), (10, 0.2, 8, 2),
                                  (11, 0.7, 4, 7), (101, 0.45, 55, 46)]:
        df = ramp(spark, n)
        for split in (S.chronological_split(df, ratio), S.chronological_split_blocked(df, ratio),
                      S.global_cutoff_split(df, ratio)):
            counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
            assert counts.get("train", 0) == train and counts.get("test", 0) == test, (n, ratio, counts)
            last_train = split.where("split = 'train'").agg(F.max("ts")).first()[0]
            first_test = split.where("split = 'test'").agg(F.min("ts")).first()[0]
            if last_train and first_test:
                assert last_train < first_test


def test_split_rejects_bad_ratio(spark):
    import pytest
    with pytest.raises(ValueError):
        S.chronological_split(ramp(spark, 5), 1.0)
    with pytest.raises(ValueError):
        S.chronological_split_blocked(ramp(spark, 5), 0.0)


def test_blocked_split_equals_plain_split(spark):
    # Made-up series: repeated hours, gaps of several days, a one-row series and a two-row one.
    rows = [(1, hourly(i), float(i)) for i in range(0, 300, 7)]
    rows += [(1, hourly(i), -1.0) for i in (14, 14, 70, 299)]
    rows += [(2, hourly(i), 2.0) for i in list(range(10)) + list(range(200, 260))]
    rows += [(3, hourly(5), 3.0), (4, hourly(1), 4.0), (4, hourly(900), 4.0)]
    df = spark.createDataFrame(rows, "series_id bigint, ts timestamp_ntz, y double")
    for ratio in (0.2, 0.45, 0.9):
        plain = S.chronological_split(df, ratio)
        blocked = S.chronological_split_blocked(df, ratio)
        assert sorted(blocked.select(*plain.columns).collect()) == sorted(plain.collect())


def test_latest_week_is_last_rows(spark):
    out = C.latest_rows(ramp(spark), ["series_id"], 168).orderBy("ts").collect()
    assert [r["y"] for r in out] == [float(i) for i in range(32, 200)]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 6, 5)), (1, dt.datetime(2024, 1, 7, 23))],
                               "series_id bigint, ts timestamp_ntz")
    rows = FE.add_calendar(df).orderBy("ts").collect()
    assert (rows[0]["dayofweek"], rows[0]["is_weekend"], rows[0]["hour"]) == (7, 1, 5)
    assert (rows[1]["dayofweek"], rows[1]["is_weekend"], rows[1]["month"]) == (1, 1, 1)


def test_date_range_is_inclusive(spark):
    df = spark.createDataFrame([(1, dt.datetime(2018, 8, 3, 23, 59, 59), 1.0),
                                (1, dt.datetime(2018, 8, 4, 0, 0, 0), 2.0),
                                (1, dt.datetime(2018, 1, 1, 0, 0, 0), 3.0)],
                               "series_id bigint, ts timestamp_ntz, y double")
    kept = sorted(r["y"] for r in C.date_range_filter(df).collect())
    assert kept == [1.0, 3.0]


def test_gaps_report_missing_hour_runs(spark):
    rows = FE.series_gaps(ramp(spark, 20, skip={5, 6, 7, 12})).orderBy("gap_start").collect()
    assert [(r["gap_start"], r["gap_end"], r["missing_hours"]) for r in rows] == [
        (hourly(5), hourly(7), 3), (hourly(12), hourly(12), 1)]


def test_blocked_features_equal_plain_ones(spark):
    df = ramp(spark, 900, skip={100, 101, 400, 599}).unionByName(ramp(spark, 500, series_id=2, skip={3}))
    plain = FE.add_base_features(df)
    for block in (169, 200, 333):
        blocked = FE.add_base_features_blocked(df, block_rows=block)
        assert blocked.columns == plain.columns
        assert sorted(blocked.collect()) == sorted(plain.collect())


def test_row_numbers_follow_time_within_series(spark):
    df = ramp(spark, 100, skip={10, 50})
    rows = FE.number_rows(df).orderBy("ts").collect()
    assert [r["_rn"] for r in rows] == list(range(98))
