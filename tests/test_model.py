import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import functions as F

from loadcast.operators import evaluation as EV
from loadcast.operators import features as FE
from loadcast.operators import supervised as S
from loadcast.operators import weather as W
from loadcast.plans.training import compare_models
from loadcast.schema import AUGMENTED_FEATURES


def planted(spark):
    """Made-up hourly load driven by the previous hour's temperature, which load history cannot reveal."""
    return spark.sql("""
        SELECT 1L AS series_id, ts, temp, 10000 + 1000 * sin(2 * pi() * i / 24) + 200 * abs(prev_temp - 15) AS y
        FROM (SELECT id AS i, TIMESTAMP_NTZ '2018-01-01 00:00:00' + make_interval(0, 0, 0, 0, CAST(id AS INT)) AS ts,
                     CAST(pmod(xxhash64(id), 51) - 15 AS DOUBLE) AS temp,
                     CAST(pmod(xxhash64(id - 1), 51) - 15 AS DOUBLE) AS prev_temp
              FROM range(2000))""")


def planted_rows(spark, with_weather=True):
    df = planted(spark)
    base = FE.add_base_features(df.select("series_id", "ts", "y"))
    if with_weather:
        weather = df.select("ts", F.col("temp").alias("temperature"))
        enriched = base.join(weather, "ts", "left")
        enriched = enriched.withColumns({c: F.lit(0.0) for c in
                                         ["dew_point", "relative_humidity", "precipitation", "snow_depth",
                                          "wind_speed", "pressure", "is_extreme_heat", "is_extreme_cold"]})
    else:
        enriched = W.absent_weather(base)
    return S.chronological_split(S.supervised_table(enriched, AUGMENTED_FEATURES), 0.2)


@pytest.fixture(scope="module")
def planted_result(spark):
    return compare_models(planted_rows(spark))


def test_weather_wins_on_planted_signal(planted_result):
    assert (planted_result.n_train, planted_result.n_test) == (1464, 367)
    m = {r["model"]: r for r in planted_result.metrics.collect()}
    assert m["augmented"]["mae"] < 0.5 * m["baseline"]["mae"]


def test_predictions_within_training_label_range(spark, planted_result):
    rows = planted_rows(spark)
    lo, hi = rows.where("split = 'train'").agg(F.min("label"), F.max("label")).first()
    for col in ("baseline_pred", "augmented_pred"):
        pmin, pmax = planted_result.scored.agg(F.min(col), F.max(col)).first()
        assert lo <= pmin and pmax <= hi


def test_metrics_equal_regression_evaluator(planted_result):
    m = {r["model"]: r for r in planted_result.metrics.collect()}
    for model in ("baseline", "augmented"):
        for metric, name in (("mae", "mae"), ("rmse", "rmse"), ("r2", "r2")):
            ev = RegressionEvaluator(labelCol="label", predictionCol=f"{model}_pred", metricName=name)
            assert m[model][metric] == pytest.approx(ev.evaluate(planted_result.scored), rel=1e-9)


def test_same_rows_give_same_model(spark, planted_result):
    again = compare_models(planted_rows(spark).repartition(5))
    cols = ["series_id", "ts", "baseline_pred", "augmented_pred"]
    assert sorted(again.scored.select(*cols).collect()) == sorted(planted_result.scored.select(*cols).collect())
    a = {r["model"]: r["mae"] for r in planted_result.metrics.collect()}
    b = {r["model"]: r["mae"] for r in again.metrics.collect()}
    assert a == pytest.approx(b, rel=1e-12)


def test_no_training_rows_is_an_error(spark):
    rows = planted_rows(spark).where("split = 'test'")
    with pytest.raises(ValueError):
        compare_models(rows)


def test_metric_values_and_constant_label(spark):
    df = spark.createDataFrame([(10.0, 12.0, 5.0), (20.0, 18.0, 5.0), (30.0, 33.0, 5.0), (40.0, 39.0, 5.0)],
                               "actual double, baseline_pred double, augmented_pred double")
    m = {r["model"]: r for r in EV.model_metrics(df).collect()}
    assert m["baseline"]["mae"] == pytest.approx(2.0)
    assert m["baseline"]["rmse"] == pytest.approx(2.1213203, rel=1e-6)
    assert m["baseline"]["r2"] == pytest.approx(0.964)
    const = df.withColumn("actual", F.lit(7.0))
    assert all(r["r2"] is None for r in EV.model_metrics(const).collect())
