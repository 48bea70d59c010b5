"""Training tables and the baseline-versus-weather forest comparison.

The comparison answers one question: does weather improve next-hour load
forecasts? Both models see the same rows and the same split; the baseline
uses 9 calendar and load-history features, the augmented model adds 9
weather features. Metrics for all models come from one aggregation over the
scored test rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions.calendar import as_date
from loadcast.operators import evaluation as EV
from loadcast.operators import features as FE
from loadcast.operators import model as M
from loadcast.operators import supervised as S
from loadcast.operators import weather as W
from loadcast.plans.features import BASE_FEATURES_CTES
from loadcast.plans.load import series_in_range
from loadcast.plans.weather import (NEAREST_STATION_CTE, SERIES_WEATHER_CTE, STATION_FEATURES_CTE,
                                    nearest_station, station_features_within)
from loadcast.schema import (AUGMENTED_FEATURES, BASELINE_FEATURES, DEFAULT_END, DEFAULT_START,
                             DEFAULT_TEST_RATIO, FEATURE_SETS, LABEL, SERIES, TS, VALUE, WEATHER_FEATURES)
from loadcast.sources.tables import read_table, scratch_path, shared_dir
from loadcast.sources.text import write_json_report, write_text_table


# ---------------------------------------------------------------- training tables

def enriched_rows(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                  end_date=DEFAULT_END, with_weather: bool = True,
                  series_id: int | None = None, one_report_per_hour: bool = False,
                  block_rows: int | None = None, clean_path: str | None = None) -> DataFrame:
    """Base features of clean hours in range, then weather from each series' nearest station.

    Every report of an hour gives a row, so k reports repeat that hour k times;
    with ``one_report_per_hour`` each station hour keeps only its smallest
    report (see ``dedupe_weather``) and no hour is repeated. With
    ``block_rows`` the feature windows run per block of rows rather than per
    series (see ``add_base_features_blocked``); the rows are the same. ``clean_path`` names a
    stored clean table to read instead of the raw feed.
    """
    load = series_in_range(spark, data_dir, start_date, end_date, clean_path)
    if series_id is not None:
        load = load.where(F.col(SERIES) == F.lit(series_id))
    base = FE.add_base_features_blocked(load, block_rows=block_rows) if block_rows \
        else FE.add_base_features(load)
    if not with_weather:
        return W.absent_weather(base)
    reports = station_features_within(spark, data_dir, start_date, end_date)
    if one_report_per_hour:
        reports = W.dedupe_weather(reports)
    return W.join_weather(base, nearest_station(spark, data_dir), reports, start_date, end_date)


def supervised_augmented(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END) -> DataFrame:
    """Complete-case rows with all 18 features, one per forecast origin and weather report."""
    return S.supervised_table(enriched_rows(spark, data_dir, start_date, end_date), AUGMENTED_FEATURES)


def supervised_baseline(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """The rows of the augmented table, projected on the nine baseline features."""
    return S.project_features(supervised_augmented(spark, data_dir, start_date, end_date), "baseline")


def supervised_no_weather(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """The training table without a weather source: the nine weather features are 0.0."""
    rows = enriched_rows(spark, data_dir, start_date, end_date, with_weather=False)
    return S.supervised_table(rows, AUGMENTED_FEATURES)


def chronological_split(spark: SparkSession, data_dir: str,
                        test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """Each training row's split ('train' or 'test') by its time rank within its series."""
    return S.chronological_split(supervised_baseline(spark, data_dir), test_ratio).select(
        SERIES, TS, "split")


def global_cutoff_split(spark: SparkSession, data_dir: str,
                        test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """Rows split at one shared cut-off; the rows are stored because the cut-off reads them too."""
    rows = stored(supervised_baseline(spark, data_dir).select(SERIES, TS))
    return S.global_cutoff_split(rows, test_ratio).select(SERIES, TS, "split")


def feature_vectors(spark: SparkSession, data_dir: str, feature_set: str = "augmented") -> DataFrame:
    """Each training row's features as one ordered array of doubles, with its label."""
    rows = supervised_augmented(spark, data_dir)
    return rows.select(SERIES, TS, S.feature_array(FEATURE_SETS[feature_set]).alias("features"), LABEL)


# ---------------------------------------------------------------- comparison

def stored(rows: DataFrame) -> DataFrame:
    """The rows as they are now, written once to the shared checkpoint folder.

    Unlike a cached plan, they are never taken for the result of a later call on newer files.
    """
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


@dataclass
class Comparison:
    """Fitted models, scored test rows and their metrics."""

    models: dict
    scored: DataFrame       # keys, ts, label, one {model}_pred column per model
    metrics: DataFrame      # model, mae, rmse, r2, n_train, n_test
    n_train: int
    n_test: int


def compare_models(rows: DataFrame, feature_sets: Mapping[str, Sequence[str]] | None = None,
                   split_col: str = "split", keys: Sequence[str] = (SERIES,),
                   partitions: int | None = None, persist: bool = True,
                   kind: str = "random_forest") -> Comparison:
    """Fit one model per feature set on the train rows and score the test rows with all of them.

    ``rows`` carries keys, ts, label, every feature and ``split_col``. Raises
    ValueError when no row is left to train on. Small models are fitted
    concurrently (see ``model.fits_at_once``); each fit is itself a distributed job. ``kind`` names
    one of ``model.REGRESSORS``.
    """
    feature_sets = dict(feature_sets or FEATURE_SETS)
    needed = sorted({c for cols in feature_sets.values() for c in cols},
                    key=lambda c: AUGMENTED_FEATURES.index(c) if c in AUGMENTED_FEATURES else 99)
    rows = rows.select(*keys, TS, LABEL, *needed, split_col)
    if persist:
        rows = stored(rows)
    counts = rows.groupBy().agg(
        F.count(F.when(F.col(split_col) == "train", 1)).alias("n_train"),
        F.count(F.when(F.col(split_col) == "test", 1)).alias("n_test")).first()
    n_train, n_test = int(counts["n_train"]), int(counts["n_test"])
    if n_train == 0:
        raise ValueError("no training rows are left after the warm-up, range and split")
    train = rows.where(F.col(split_col) == "train")
    test = rows.where(F.col(split_col) == "test")
    if partitions is None:
        partitions = M.layout_partitions(n_train)
    with ThreadPoolExecutor(max_workers=M.fits_at_once(n_train, len(feature_sets))) as pool:
        futures = {name: pool.submit(M.fit_forest, train, cols, name, partitions, keys, kind=kind)
                   for name, cols in feature_sets.items()}
        models = {name: f.result() for name, f in futures.items()}
    scored = test
    for name, model in models.items():
        scored = M.score(model, scored, name)
    scored = scored.select(*keys, TS, LABEL, *[f"{n}_pred" for n in models])
    if persist:
        scored = stored(scored)
    metrics = EV.model_metrics(scored, (), {n: f"{n}_pred" for n in models}, actual=LABEL)
    metrics = metrics.select("model", "mae", "rmse", "r2",
                             F.lit(n_train).cast("bigint").alias("n_train"),
                             F.lit(n_test).cast("bigint").alias("n_test"))
    return Comparison(models, scored, metrics, n_train, n_test)


def split_rows(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
               test_ratio: float = DEFAULT_TEST_RATIO, with_weather: bool = True,
               global_split: bool = False, series_id: int | None = None,
               block_rows: int | None = None, clean_path: str | None = None) -> DataFrame:
    """Complete-case training rows with a ``split`` column.

    With ``block_rows`` no step holds a whole series in one task: features run
    per block of rows and the per-series split ranks rows from per-day counts.
    """
    rows = S.supervised_table(
        enriched_rows(spark, data_dir, start_date, end_date, with_weather, series_id,
                      block_rows=block_rows, clean_path=clean_path),
        AUGMENTED_FEATURES)
    if global_split:
        return S.global_cutoff_split(stored(rows), test_ratio)
    if block_rows:
        # The split reads the rows three times (hour counts, day counts, the join back).
        return S.chronological_split_blocked(stored(rows), test_ratio)
    return S.chronological_split(rows, test_ratio)


def comparison_report(metrics: DataFrame, start_date=DEFAULT_START,
                      end_date=DEFAULT_END) -> DataFrame:
    """One-row run report: both models' metrics, feature lists and the date range."""
    def model_struct(name):
        s = F.struct(F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("r2").alias("R2"))
        return F.max(F.when(F.col("model") == name, s)).alias(name)

    return metrics.groupBy().agg(model_struct("baseline"), model_struct("augmented")).select(
        "baseline", "augmented",
        F.array(*[F.lit(c) for c in BASELINE_FEATURES]).alias("base_features"),
        F.array(*[F.lit(c) for c in AUGMENTED_FEATURES]).alias("aug_features"),
        F.struct(F.lit(as_date(start_date).isoformat()).alias("start_date"),
                 F.lit(as_date(end_date).isoformat()).alias("end_date")).alias("date_range"))


def export_predictions(scored: DataFrame, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Baseline and augmented outputs matched on keys and origin, ``actual`` from the baseline."""
    base = scored.select(*keys, TS, F.col(LABEL).alias("actual"), "baseline_pred")
    aug = scored.select(*keys, TS, F.col(LABEL).alias("actual"), "augmented_pred")
    return EV.align_predictions(base, aug, [*keys, TS])


def compare_feature_sets(spark: SparkSession, data_dir: str, start_date=DEFAULT_START,
                         end_date=DEFAULT_END, test_ratio: float = DEFAULT_TEST_RATIO,
                         output_dir: str | None = None, with_weather: bool = True,
                         global_split: bool = False, series_id: int | None = None,
                         write: bool = True, block_rows: int | None = None,
                         clean_path: str | None = None) -> Comparison:
    """Run the comparison; write the predictions table and the JSON run report.

    ``output_dir`` receives ``predictions/`` (text with a header row, ``ts``
    printed as ``Datetime``) and ``report/`` (one compact JSON document).
    ``block_rows`` is for series too long for one task (see ``split_rows``). ``clean_path`` names
    a stored clean table, kept by merges or a stream, to read instead of cleaning the feed again.
    """
    rows = split_rows(spark, data_dir, start_date, end_date, test_ratio, with_weather,
                      global_split, series_id, block_rows, clean_path)
    result = compare_models(rows)
    if write:
        out = output_dir or scratch_path(spark, "comparison")
        write_text_table(export_predictions(result.scored), f"{out}/predictions")
        write_json_report(comparison_report(result.metrics, start_date, end_date), f"{out}/report")
    return result


def compare_feature_sets_metrics(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The comparison's metrics: one row per model with test error and row counts."""
    return compare_feature_sets(spark, data_dir, **kw).metrics


def compare_feature_sets_global_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with all series split at one shared time cut-off; metrics only."""
    return compare_feature_sets(spark, data_dir, global_split=True, write=False).metrics


def compare_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison with no weather source: the augmented model sees all-zero weather."""
    return compare_feature_sets(spark, data_dir, with_weather=False, write=False).metrics


def compare_feature_sets_single_series(spark: SparkSession, data_dir: str, series_id: int | None = None,
                                       start_date=DEFAULT_START, end_date=DEFAULT_END,
                                       test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """The comparison restricted to one series from the start, as for one region's load."""
    if series_id is None:
        raise ValueError("series_id is required")
    known = read_table(spark, data_dir, "load_series").where(F.col(SERIES) == F.lit(series_id))
    if known.isEmpty():
        raise ValueError(f"unknown series_id {series_id}")
    return compare_feature_sets(spark, data_dir, start_date, end_date, test_ratio,
                                series_id=series_id, write=False).metrics


def compare_feature_sets_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pooled comparison's test error broken down by series."""
    scored = compare_feature_sets(spark, data_dir, write=False).scored
    m = EV.model_metrics(scored, [SERIES], EV.MODELS, actual=LABEL)
    return m.select(SERIES, "model", F.col("n").alias("n_test"), "mae", "rmse", "r2")


def compare_feature_sets_by_area(spark: SparkSession, data_dir: str,
                                 test_ratio: float = DEFAULT_TEST_RATIO,
                                 max_parallel: int = 8, block_rows: int | None = None) -> DataFrame:
    """A separate pair of forests per balancing area with training and test rows.

    Areas come from ``load_series``. Each area's fit is a distributed job; up
    to ``max_parallel`` areas are fitted at once, fewer if they are large; small areas leave most task
    slots idle, so concurrent fits keep the cluster busy. ``block_rows`` is for
    series too long for one task (see ``split_rows``).
    """
    rows = split_rows(spark, data_dir, test_ratio=test_ratio, block_rows=block_rows)
    areas = read_table(spark, data_dir, "load_series").select(SERIES, "area_code")
    rows = stored(rows.join(areas, SERIES))
    usable = (rows.groupBy("area_code")
              .agg(F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
                   F.count(F.when(F.col("split") == "test", 1)).alias("n_test"))
              .where((F.col("n_train") > 0) & (F.col("n_test") > 0))
              .orderBy("area_code").collect())

    def run(area):
        part = rows.where(F.col("area_code") == F.lit(area)).drop("area_code")
        return compare_models(part, persist=False).metrics.withColumn("area_code", F.lit(area))

    if not usable:
        schema = "area_code string, model string, mae double, rmse double, r2 double, " \
                 "n_train bigint, n_test bigint"
        return spark.createDataFrame([], schema)
    held = len(FEATURE_SETS) * max(r["n_train"] for r in usable)
    with ThreadPoolExecutor(max_workers=M.fits_at_once(held, min(max_parallel, len(usable)))) as pool:
        parts = list(pool.map(run, [r["area_code"] for r in usable]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("area_code", "model", "mae", "rmse", "r2", "n_train", "n_test")


def forest_predictions(spark: SparkSession, data_dir: str, feature_set: str) -> DataFrame:
    """Fit one forest on a named feature set and predict each test row's next-hour load."""
    rows = split_rows(spark, data_dir)
    result = compare_models(rows, {feature_set: FEATURE_SETS[feature_set]})
    return result.scored.select(SERIES, TS, F.col(LABEL).alias("actual"), f"{feature_set}_pred")


def forest_predictions_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the baseline forest's next-hour prediction."""
    return forest_predictions(spark, data_dir, "baseline")


def forest_predictions_augmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the weather-augmented forest's next-hour prediction."""
    return forest_predictions(spark, data_dir, "augmented")


def forecast_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Test rows with actual load and both forests' predictions, as written to text."""
    from loadcast.schema import FORECAST_SCHEMA
    from loadcast.sources.text import read_text_table

    out = output_dir or scratch_path(spark, "comparison")
    compare_feature_sets(spark, data_dir, output_dir=out)
    schema = T.StructType([f for f in FORECAST_SCHEMA.fields if f.name != "run_id"])
    return read_text_table(spark, f"{out}/predictions", schema)


def run_report(spark: SparkSession, data_dir: str, output_dir: str | None = None,
               start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The run report as written: one compact JSON document, read back."""
    out = output_dir or scratch_path(spark, "comparison")
    compare_feature_sets(spark, data_dir, start_date, end_date, output_dir=out)
    return spark.read.schema(REPORT_SCHEMA).json(f"{out}/report")


_METRIC_STRUCT = T.StructType([T.StructField(n, T.DoubleType()) for n in ("MAE", "RMSE", "R2")])
REPORT_SCHEMA = T.StructType([
    T.StructField("baseline", _METRIC_STRUCT),
    T.StructField("augmented", _METRIC_STRUCT),
    T.StructField("base_features", T.ArrayType(T.StringType())),
    T.StructField("aug_features", T.ArrayType(T.StringType())),
    T.StructField("date_range", T.StructType([T.StructField("start_date", T.StringType()),
                                              T.StructField("end_date", T.StringType())])),
])


def naive_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test error of repeating the load of an hour, day or week before: the bar for both forests.

    Earlier loads are counted in rows back from the predicted row, on the comparison's test rows.
    """
    ago = {"last_hour": 0, "last_day": 23, "last_week": 167}  # rows before the origin
    past = series_in_range(spark, data_dir).select(
        SERIES, TS, *[F.lag(VALUE, k).over(FE.series_window()).alias(name) for name, k in ago.items()])
    test = split_rows(spark, data_dir).where("split = 'test'").select(SERIES, TS, LABEL)
    metrics = EV.model_metrics(test.join(past, [SERIES, TS]), models={name: name for name in ago}, actual=LABEL)
    return metrics.select(F.col("model").alias("method"), F.col("n").alias("n_test"), "mae", "rmse", "r2")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's share of the variance that the comparison's forests explain by splits."""
    models = compare_feature_sets(spark, data_dir, write=False).models
    rows = [(name, feature, feature in WEATHER_FEATURES, float(share)) for name, model in models.items()
            for feature, share in zip(FEATURE_SETS[name], model.stages[-1].featureImportances.toArray(), strict=True)]
    return spark.createDataFrame(rows, "model string, feature string, is_weather boolean, importance double")


def monthly_backtest(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                     max_parallel: int = 4) -> DataFrame:
    """Both models' error in each month, refitted on all rows before it; the first month is never tested."""
    month = F.trunc(TS, "month")
    rows = stored(supervised_augmented(spark, data_dir, start_date, end_date).withColumn("test_month", month))
    sizes = rows.groupBy("test_month").count().orderBy("test_month").collect()
    months = [r["test_month"] for r in sizes]

    def run(tested):
        part = rows.where(F.col("test_month") <= F.lit(tested)).withColumn(
            "split", F.when(F.col("test_month") < F.lit(tested), "train").otherwise("test"))
        return compare_models(part, persist=False).metrics.select(F.lit(tested).alias("test_month"), "*")

    if len(months) < 2:
        return spark.createDataFrame([], "test_month date, model string, mae double, rmse double, r2 double, "
                                         "n_train bigint, n_test bigint")
    held = len(FEATURE_SETS) * sum(r["count"] for r in sizes[:-1])
    with ThreadPoolExecutor(max_workers=M.fits_at_once(held, max_parallel)) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, months[1:]))


def fit_on_history(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                   output_dir: str | None = None,
                   clean_path: str | None = None) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Both forests fitted on all labelled rows, and the latest row of each series with all features.

    The models are saved as ``baseline`` and ``augmented`` under ``output_dir``, to be loaded with
    ``PipelineModel.load``. ``clean_path`` names a stored clean table to read instead of the feed.
    ValueError if no row is left to train on.
    """
    rows = stored(enriched_rows(spark, data_dir, start_date, end_date, one_report_per_hour=True, clean_path=clean_path))
    train = S.supervised_table(rows, AUGMENTED_FEATURES)
    n_train = train.count()
    if not n_train:
        raise ValueError("no training rows are left after the warm-up and range")
    out, models = output_dir or scratch_path(spark, "models"), {}
    for name, features in FEATURE_SETS.items():
        models[name] = M.fit_forest(train, features, name, M.layout_partitions(n_train))
        models[name].save(f"{out}/{name}")
    return models, rows.where(F.col(LABEL).isNull() & S.complete_case(rows, AUGMENTED_FEATURES))


def next_hour_forecast(spark: SparkSession, data_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                       output_dir: str | None = None) -> DataFrame:
    """Forecast the load after each series' latest row, by forests fitted on all labelled history.

    The fitted models are kept, see :func:`fit_on_history`.
    """
    models, latest = fit_on_history(spark, data_dir, start_date, end_date, output_dir)
    for name, model in models.items():
        latest = M.score(model, latest, name)
    return latest.select(SERIES, TS, VALUE, "baseline_pred", "augmented_pred")


def compare_model_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison repeated with boosted trees and linear least squares beside the random forest."""
    rows = stored(split_rows(spark, data_dir))
    parts = [compare_models(rows, persist=False, kind=kind).metrics.select(F.lit(kind).alias("model_type"), "*")
             for kind in M.REGRESSORS]
    return reduce(DataFrame.unionByName, parts)


#: Public holidays in the default study period.
HOLIDAYS = (dt.date(2018, 1, 1), dt.date(2018, 1, 15), dt.date(2018, 2, 19), dt.date(2018, 5, 28), dt.date(2018, 7, 4))


def compare_with_holidays(spark: SparkSession, data_dir: str, holidays: Sequence[dt.date] = HOLIDAYS) -> DataFrame:
    """Whether knowing public holidays improves the forecasts: the comparison with and without ``is_holiday``.

    The errors are given over all test rows and over those on holidays alone.
    """
    is_holiday = F.to_date(TS).isin([as_date(day) for day in holidays])
    sets = dict(FEATURE_SETS) | {f"{name}_holiday": [*features, "is_holiday"] for name, features in FEATURE_SETS.items()}
    result = compare_models(split_rows(spark, data_dir).withColumn("is_holiday", is_holiday.cast("int")), sets)
    on_holidays = EV.model_metrics(result.scored.where(is_holiday), (), {n: f"{n}_pred" for n in sets}, actual=LABEL)
    on_holidays = on_holidays.select("model", F.col("n").alias("n_holiday"), F.col("mae").alias("holiday_mae"))
    return result.metrics.join(on_holidays, "model", "left").select(
        "model", "n_train", "n_test", "mae", "rmse", "r2", F.coalesce("n_holiday", F.lit(0)).alias("n_holiday"),
        "holiday_mae")


def tune_forests(spark: SparkSession, data_dir: str, num_trees: Sequence[int] = (20, 50),
                 max_depth: Sequence[int] = (5, 8, 12), test_ratio: float = DEFAULT_TEST_RATIO,
                 output_dir: str | None = None, max_parallel: int = 8) -> DataFrame:
    """Choose the number and depth of both forests' trees by their error on later rows.

    The later part of each series' training rows validates the forests fitted on the earlier part;
    test rows take no part in the choice. The best forest of each feature set is fitted again on all
    training rows, measured on the test rows and saved under its name in ``output_dir``. ValueError
    if no row is left to fit or validate on.
    """
    rows = split_rows(spark, data_dir, test_ratio=test_ratio)
    train = S.chronological_split(rows.where("split = 'train'"), test_ratio, col="part")
    rows = stored(train.withColumn("split", F.when(F.col("part") == "train", "fit").otherwise("valid")).drop("part")
                  .unionByName(rows.where("split = 'test'")))
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    n_fit, n_valid = counts.get("fit", 0), counts.get("valid", 0)
    if not n_fit or not n_valid:
        raise ValueError("no rows are left to fit or validate on after the warm-up, range and split")

    def measure(name, trees, depth, fitted, n_rows, judged):
        model = M.fit_forest(rows.where(fitted), FEATURE_SETS[name], name, M.layout_partitions(n_rows), trees=trees,
                             depth=depth)
        scored = M.score(model, rows.where(judged), name)
        return model, EV.model_metrics(scored, (), {name: f"{name}_pred"}, actual=LABEL).first()["rmse"]

    choices = [(name, trees, depth) for name in FEATURE_SETS for trees in sorted(set(num_trees))
               for depth in sorted(set(max_depth))]
    with ThreadPoolExecutor(max_workers=M.fits_at_once(n_fit, max_parallel)) as pool:
        errors = dict(zip(choices, pool.map(
            lambda choice: measure(*choice, "split = 'fit'", n_fit, "split = 'valid'")[1], choices), strict=True))
    out, tested = output_dir or scratch_path(spark, "tuned_models"), {}
    for name in FEATURE_SETS:
        best = min((c for c in choices if c[0] == name), key=lambda c: (errors[c], *c[1:]))
        model, tested[best] = measure(*best, "split <> 'test'", n_fit + n_valid, "split = 'test'")
        model.save(f"{out}/{name}")
    return spark.createDataFrame(
        [(*c, n_fit, n_valid, errors[c], c in tested, tested.get(c)) for c in choices],
        "model string, num_trees int, max_depth int, n_fit bigint, n_valid bigint, valid_rmse double, "
        "is_best boolean, test_rmse double")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The training table restated in SQL; model fits have no SQL form.

_BASE = ["hour", "dayofweek", "month", "is_weekend", "lag_1", "lag_24", "lag_168",
         "roll_mean_24", "roll_mean_168"]
_W9 = ["temperature", "dew_point", "relative_humidity", "precipitation", "snow_depth",
       "wind_speed", "pressure", "is_extreme_heat", "is_extreme_cold"]

SUPERVISED_CTES = (BASE_FEATURES_CTES + "," + STATION_FEATURES_CTE + "," + NEAREST_STATION_CTE
                   + "," + SERIES_WEATHER_CTE + """,
enriched AS (
  SELECT f.*, """ + ", ".join(f"COALESCE(CAST(sw.{c} AS DOUBLE), 0.0) AS {c}" for c in _W9) + """
  FROM feats f LEFT JOIN sw ON f.series_id = sw.series_id AND f.ts = sw.ts),
sup AS (
  SELECT series_id, ts, date, label, """ + ", ".join(_BASE + _W9) + """
  FROM enriched
  WHERE label IS NOT NULL AND NOT isnan(label) AND """ + " AND ".join(
    f"{c} IS NOT NULL" for c in _BASE + _W9) + """)
""")

SUPERVISED_AUGMENTED_SQL = SUPERVISED_CTES + "SELECT * FROM sup"
SUPERVISED_BASELINE_SQL = SUPERVISED_CTES + "SELECT series_id, ts, date, label, " + ", ".join(
    _BASE) + " FROM sup"
SUPERVISED_NO_WEATHER_SQL = BASE_FEATURES_CTES + "SELECT series_id, ts, date, label, " + ", ".join(
    _BASE) + ", " + ", ".join(f"0.0 AS {c}" for c in _W9) + """
FROM feats WHERE label IS NOT NULL AND """ + " AND ".join(f"{c} IS NOT NULL" for c in _BASE)
CHRONOLOGICAL_SPLIT_SQL = SUPERVISED_CTES + """
SELECT series_id, ts,
       CASE WHEN percent_rank() OVER (PARTITION BY series_id ORDER BY ts)
                 < 1.0 - CAST(0.2 AS DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM sup"""
GLOBAL_CUTOFF_SPLIT_SQL = SUPERVISED_CTES + """,
times AS (SELECT ts, percent_rank() OVER (ORDER BY ts) AS pr FROM (SELECT DISTINCT ts FROM sup))
SELECT s.series_id, s.ts,
       CASE WHEN t.pr < 1.0 - CAST(0.2 AS DOUBLE) THEN 'train' ELSE 'test' END AS split
FROM sup s JOIN times t USING (ts)"""
FEATURE_VECTORS_SQL = SUPERVISED_CTES + "SELECT series_id, ts, [" + ", ".join(
    f"CAST({c} AS DOUBLE)" for c in _BASE + _W9) + "] AS features, label FROM sup"
NAIVE_BENCHMARK_SQL = SUPERVISED_CTES + """,
ranked AS (SELECT series_id, ts, label, percent_rank() OVER (PARTITION BY series_id ORDER BY ts) AS pr FROM sup),
past AS (
  SELECT series_id, ts, y AS last_hour, lag(y, 23) OVER w AS last_day, lag(y, 167) OVER w AS last_week
  FROM inrange WINDOW w AS (PARTITION BY series_id ORDER BY ts)),
test AS (SELECT * FROM ranked JOIN past USING (series_id, ts) WHERE pr >= 1.0 - CAST(0.2 AS DOUBLE))
""" + " UNION ALL ".join(f"""
SELECT '{m}' AS method, count(*) AS n_test, avg(abs(label - {m})) AS mae, sqrt(avg(pow(label - {m}, 2))) AS rmse,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(pow(label - {m}, 2)) / var_pop(label) END AS r2 FROM test"""
                         for m in ("last_hour", "last_day", "last_week"))
