"""Model jobs on small tables: which rows they score, and that predictions and metrics fit them."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loadcast.operators import weather as W
from loadcast.plans import training
from loadcast.schema import AUGMENTED_FEATURES, BASELINE_FEATURES, WEATHER_OBS_SCHEMA


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def split(spark, folder):
    return training.split_rows(spark, folder).toPandas()


def expect_metrics(row, actual, predicted):
    error = actual - predicted
    assert row["mae"] == pytest.approx(error.abs().mean())
    assert row["rmse"] == pytest.approx((error ** 2).mean() ** 0.5)
    assert row["r2"] == pytest.approx(1 - (error ** 2).mean() / actual.var(ddof=0))


def keys(rows):
    return sorted(zip(rows["series_id"], rows["ts"], strict=True))


@pytest.mark.parametrize("name", ["baseline", "augmented"])
def test_forest_predictions_cover_the_test_rows(spark, folder, split, name):
    job = {"baseline": training.forest_predictions_baseline, "augmented": training.forest_predictions_augmented}[name]
    found, train = job(spark, folder).toPandas(), split[split.split == "train"]
    assert keys(found) == keys(split[split.split == "test"])
    assert found[f"{name}_pred"].between(train.label.min(), train.label.max()).all()
    assert found[f"{name}_pred"].nunique() > 10
    assert sorted(found.actual) == sorted(split[split.split == "test"].label)


def test_export_report_and_metrics_agree(spark, folder, split, scratch):
    result = training.compare_feature_sets(spark, folder, output_dir=scratch)
    scored = result.scored.toPandas()
    metrics = {r["model"]: r for r in result.metrics.collect()}
    report = spark.read.schema(training.REPORT_SCHEMA).json(f"{scratch}/report").first()
    for name in ("baseline", "augmented"):
        expect_metrics(metrics[name], scored.label, scored[f"{name}_pred"])
        assert report[name]["MAE"] == pytest.approx(metrics[name]["mae"])
        assert (metrics[name]["n_train"], metrics[name]["n_test"]) == tuple(
            (split.split == s).sum() for s in ("train", "test"))
    assert report["base_features"] == BASELINE_FEATURES and report["aug_features"] == AUGMENTED_FEATURES
    assert report["date_range"].asDict() == {"start_date": "2018-01-01", "end_date": "2018-08-03"}
    assert set(keys(training.forecast_export(spark, folder).toPandas())) == set(keys(scored))


def test_errors_by_series_and_without_weather(spark, folder, split):
    sizes = split[split.split == "test"].groupby("series_id").size().to_dict()
    found = training.compare_feature_sets_per_series(spark, folder).toPandas()
    for _, rows in found.groupby("model"):
        assert dict(zip(rows.series_id, rows.n_test, strict=True)) == sizes
    plain = {r["model"]: r for r in training.compare_without_weather(spark, folder).collect()}
    assert plain["baseline"]["n_train"] == plain["augmented"]["n_train"] > 0
    # Nine constant columns carry no information, so both errors stay close.
    assert plain["augmented"]["mae"] == pytest.approx(plain["baseline"]["mae"], rel=0.5)


def test_shared_cutoff_and_areas(spark, folder, split):
    shared = training.split_rows(spark, folder, global_split=True).toPandas()
    assert shared[shared.split == "train"].ts.max() < shared[shared.split == "test"].ts.min()
    row = training.compare_feature_sets_global_cutoff(spark, folder).first()
    assert (row["n_train"], row["n_test"]) == tuple((shared.split == s).sum() for s in ("train", "test"))
    areas = training.compare_feature_sets_by_area(spark, folder).toPandas()
    baseline = areas[areas.model == "baseline"]
    assert baseline.n_train.sum() + baseline.n_test.sum() == len(split)


def test_feature_importance_sums_to_one(spark, folder):
    found = training.feature_importance(spark, folder).toPandas()
    for name, features in (("baseline", BASELINE_FEATURES), ("augmented", AUGMENTED_FEATURES)):
        rows = found[found.model == name]
        assert list(rows.feature) == features and (rows.importance >= 0).all()
        assert rows.importance.sum() == pytest.approx(1)
    assert found.is_weather.sum() == 9


def test_backtest_trains_on_all_earlier_months(spark, folder, split):
    found = training.monthly_backtest(spark, folder).toPandas()
    months = split.ts.dt.to_period("M").value_counts().sort_index()
    for _, rows in found.sort_values("test_month").groupby("model"):
        assert list(rows.n_test) == list(months[1:])
        assert list(rows.n_train) == list(months.cumsum()[:-1])


def test_next_hour_forecast_can_be_repeated_from_saved_models(spark, folder, scratch):
    found = training.next_hour_forecast(spark, folder, output_dir=scratch)
    rows = found.toPandas()
    clean = training.series_in_range(spark, folder).groupBy("series_id").agg(
        F.max("ts").alias("ts"), F.max_by("y", "ts").alias("y"), F.count("*").alias("n")).where("n >= 169").toPandas()
    assert sorted(zip(rows.series_id, rows.ts, rows.y)) == sorted(zip(clean.series_id, clean.ts, clean.y))
    assert PipelineModel.load(f"{scratch}/augmented").stages[-1].numFeatures == len(AUGMENTED_FEATURES)


def test_holidays_beside_the_plain_comparison(spark, folder, split):
    test = split[split.split == "test"]
    day = test.ts.dt.date.iloc[0]
    found = training.compare_with_holidays(spark, folder, [day, day]).toPandas().set_index("model")
    assert set(found.index) == {"baseline", "augmented", "baseline_holiday", "augmented_holiday"}
    assert set(found.n_holiday) == {(test.ts.dt.date == day).sum()} and (found.holiday_mae > 0).all()
    plain = training.compare_feature_sets(spark, folder, write=False).metrics.toPandas().set_index("model")
    for name in ("baseline", "augmented"):
        assert found.mae[name] == pytest.approx(plain.mae[name])
    none = training.compare_with_holidays(spark, folder, []).toPandas()
    assert set(none.n_holiday) == {0} and none.holiday_mae.isna().all()


def test_tuning_chooses_without_the_test_rows(spark, folder, split, scratch):
    found = training.tune_forests(spark, folder, (3, 5, 3), (2, 6), output_dir=scratch).toPandas()
    assert len(found) == 8 and set(found.n_fit + found.n_valid) == {(split.split == "train").sum()}
    for name, rows in found.groupby("model"):
        best = rows[rows.is_best]
        assert len(best) == 1 and best.valid_rmse.item() == rows.valid_rmse.min() and best.test_rmse.item() > 0
        assert rows[~rows.is_best].test_rmse.isna().all()
        forest = PipelineModel.load(f"{scratch}/{name}").stages[-1]
        assert forest.getNumTrees == best.num_trees.item()
    with pytest.raises(ValueError, match="fit or validate"):
        training.tune_forests(spark, folder, test_ratio=0.99999)


def test_model_types_share_rows(spark, folder, split):
    found = training.compare_model_types(spark, folder).toPandas()
    assert sorted(zip(found.model_type, found.model)) == [
        (t, m) for t in ("boosted_trees", "linear", "random_forest") for m in ("augmented", "baseline")]
    assert set(found.n_test) == {(split.split == "test").sum()}
    assert (found.mae > 0).all()


def test_join_by_instant_across_zones_and_clock_changes(spark):
    def at(*clock):
        return dt.datetime(2018, *clock)

    hours = [at(1, 1, 12), at(3, 11, 2, 30), at(5, 1, 0)]  # the second is skipped in New York
    load = spark.createDataFrame([(s, t, 1.0) for s in (1, 2) for t in hours],
                                 "series_id bigint, ts timestamp_ntz, y double")
    series = spark.createDataFrame([(1, "America/New_York"), (2, "America/Chicago")], "series_id bigint, tz_name string")
    stations = spark.createDataFrame([(7, "America/Chicago")], "station_id bigint, tz_name string")
    nearest = spark.createDataFrame([(1, 7)], "series_id bigint, station_id bigint")
    # Made-up reports on Chicago's clock.
    reports = [(7, "2018-01-01 11:00:00", 5.0), (7, "2018-01-01 12:00:00", 6.0), (7, "2018-03-11 01:30:00", 7.0)]
    obs = spark.createDataFrame([(*r, *[None] * 8) for r in reports], WEATHER_OBS_SCHEMA)
    found = W.join_weather_by_instant(load, series, nearest, W.station_weather_features(obs), stations)
    got = {(r["series_id"], r["ts"]): (r["ts_utc"], r["temperature"]) for r in found.collect()}
    assert got == {(1, hours[0]): (at(1, 1, 17), 5.0), (1, hours[1]): (at(3, 11, 7, 30), 7.0),
                   (1, hours[2]): (at(5, 1, 4), 0.0), (2, hours[0]): (at(1, 1, 18), 0.0),
                   (2, hours[1]): (at(3, 11, 8, 30), 0.0), (2, hours[2]): (at(5, 1, 5), 0.0)}
