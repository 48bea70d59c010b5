"""Reports over exported forecasts: metrics, weather gain, traces and text round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.operators import evaluation as EV
from loadcast.plans.weather import NEAREST_STATION_CTE, WEATHER_DEDUPE_SQL, nearest_station, weather_dedupe
from loadcast.schema import FLAGS, FORECAST_SCHEMA
from loadcast.sources.tables import read_table, scratch_path
from loadcast.sources.text import read_text_table, write_text_table

RUN_KEYS = ["run_id", "series_id"]


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported forecasts table: run, series, origin, actual and both models' predictions."""
    return read_table(spark, data_dir, "forecasts")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R2 per run, series and model; repeated rows count as often as they occur."""
    return EV.model_metrics(forecasts(spark, data_dir), RUN_KEYS).select(
        *RUN_KEYS, "model", "n", "mae", "rmse", "r2")


def pooled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and R2 of each model over all exported forecasts, repeats counted."""
    return EV.model_metrics(forecasts(spark, data_dir)).select("model", "n", "mae", "rmse", "r2")


def metrics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's error per balancing area, over all runs.

    Forecast rows are first reduced to additive sums per series (partially on
    every task), so the join to ``load_series`` and the shuffle by area carry
    one small row per series and task, never forecast rows; a large area costs
    no more than a small one. The variance of ``actual`` comes from the merged
    sums of ``actual`` and its square.
    """
    per_series = EV.additive_sums(forecasts(spark, data_dir), ["series_id"])
    series = read_table(spark, data_dir, "load_series").select("series_id", "area_code")
    return EV.metrics_from_additive(per_series.join(series, "series_id"), ["area_code"]).select(
        "area_code", "model", "n", "mae", "rmse", "r2")


def weather_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and series: percent change in MAE and RMSE with weather, and the R2 change."""
    return EV.weather_gain(EV.model_metrics(forecasts(spark, data_dir), RUN_KEYS), RUN_KEYS)


def weather_gain_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run's gain from weather is more than chance: its MAE change with a 95% interval."""
    return EV.gain_intervals(forecasts(spark, data_dir), RUN_KEYS)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two separately exported prediction sets matched on run, series and origin."""
    fc = forecasts(spark, data_dir)
    keys = [*RUN_KEYS, "ts"]
    a = fc.select(*keys, "actual", "baseline_pred")
    b = fc.select(*keys, "actual", "augmented_pred")
    return EV.align_predictions(a, b, keys).select(*keys, "actual", "baseline_pred", "augmented_pred")


def absolute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported forecast row with each model's absolute error."""
    return EV.absolute_errors(forecasts(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """The last ``n`` rows (by origin) of each run and series, counted as rows, not hours."""
    return EV.latest_forecast_rows(forecasts(spark, data_dir), n)


def latest_week_traces(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Long table of the latest week per run and series: actual load and both models' predictions."""
    return EV.latest_week_traces(forecasts(spark, data_dir), n)


def error_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of both models' absolute errors over the whole test period."""
    return EV.error_traces(forecasts(spark, data_dir))


def sorted_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All forecasts in ascending run, series and origin order (a range-partitioned sort)."""
    return forecasts(spark, data_dir).orderBy(*RUN_KEYS, "ts")


def predictions_roundtrip(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Forecasts written as text (``Datetime`` column, header row) and read back by schema."""
    path = output_path or scratch_path(spark, "predictions")
    write_text_table(forecasts(spark, data_dir), path)
    return read_text_table(spark, path, FORECAST_SCHEMA)


def prediction_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          n: int = 168) -> DataFrame:
    """The latest-week and absolute-error chart tables, each written separately.

    Returns both, told apart by ``chart``.
    """
    fc = forecasts(spark, data_dir)
    out = output_dir or scratch_path(spark, "prediction_report")
    latest = EV.latest_week_traces(fc, n).select(F.lit("latest_week").alias("chart"), "*")
    errors = EV.error_traces(fc, value_name="value").select(F.lit("abs_error").alias("chart"), "*")
    latest.write.mode("overwrite").parquet(f"{out}/latest_week")
    errors.write.mode("overwrite").parquet(f"{out}/abs_error")
    return spark.read.parquet(f"{out}/latest_week").unionByName(spark.read.parquet(f"{out}/abs_error"))


def errors_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's error in extreme heat, extreme cold, normal and unknown weather, over all forecasts.

    The weather is that of the series' nearest station at the forecast's wall-clock hour.
    """
    weather = weather_dedupe(spark, data_dir).select("station_id", "ts", "temperature", *FLAGS)
    heat, cold = (F.col(flag) == 1 for flag in FLAGS)
    condition = (F.when(F.col("temperature").isNull(), "unknown").when(heat, "heat").when(cold, "cold")
                 .otherwise("normal"))
    placed = forecasts(spark, data_dir).join(
        nearest_station(spark, data_dir).select("series_id", "station_id"), "series_id", "left")
    rows = placed.join(weather, ["station_id", "ts"], "left").withColumn("condition", condition)
    return EV.model_metrics(rows, ["condition"])


def dashboard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models' errors by balancing area, month and hour of day, with all subtotals.

    A null means all areas, months or hours. Forecasts are summed by series, month and hour first, so
    only these sums are repeated for the subtotals. ``augmented_wins`` is the share of forecasts
    where the augmented model is closer.
    """
    areas = read_table(spark, data_dir, "load_series").select("series_id", "area_code")
    errors = {model: F.abs(F.col("actual") - F.col(pred)) for model, pred in EV.MODELS.items()}
    sums = [F.count("*").alias("n"), F.count_if(errors["augmented"] < errors["baseline"]).alias("wins")]
    n = F.sum("n")
    shares = [n.alias("n")]
    for model, error in errors.items():
        sums += [F.sum(error).alias(f"{model}_sum"), F.sum(error * error).alias(f"{model}_squares")]
        shares += [(F.sum(f"{model}_sum") / n).alias(f"{model}_mae"),
                   F.sqrt(F.sum(f"{model}_squares") / n).alias(f"{model}_rmse")]
    parts = forecasts(spark, data_dir).groupBy("series_id", F.trunc("ts", "month").alias("month"),
                                               F.hour("ts").alias("hour")).agg(*sums)
    return parts.join(areas, "series_id").cube("area_code", "month", "hour").agg(
        *shares, (F.sum("wins") / n).alias("augmented_wins")).select(
        "area_code", "month", "hour", "n", "baseline_mae", "augmented_mae", "baseline_rmse", "augmented_rmse",
        "augmented_wins")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _metrics_select(pred: str) -> str:
    e = f"(actual - {pred})"
    return (f"CAST(count(*) AS BIGINT) AS n, avg(abs({e})) AS mae, sqrt(avg({e} * {e})) AS rmse, "
            f"CASE WHEN var_pop(actual) > 0 THEN 1 - avg({e} * {e}) / var_pop(actual) END AS r2")


REGRESSION_METRICS_SQL = " UNION ALL ".join(
    f"SELECT run_id, series_id, '{m}' AS model, {_metrics_select(p)} FROM forecasts "
    f"GROUP BY run_id, series_id" for m, p in (("baseline", "baseline_pred"),
                                               ("augmented", "augmented_pred")))
POOLED_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS model, {_metrics_select(p)} FROM forecasts"
    for m, p in (("baseline", "baseline_pred"), ("augmented", "augmented_pred")))
METRICS_BY_AREA_SQL = " UNION ALL ".join(
    f"SELECT s.area_code, '{m}' AS model, {_metrics_select(p)} "
    f"FROM forecasts f JOIN load_series s USING (series_id) GROUP BY s.area_code"
    for m, p in (("baseline", "baseline_pred"), ("augmented", "augmented_pred")))
DASHBOARD_ERRORS_SQL = """
WITH e AS (
  SELECT area_code, CAST(date_trunc('month', ts) AS DATE) AS month, hour(ts) AS hour,
         abs(actual - baseline_pred) AS b, abs(actual - augmented_pred) AS a
  FROM forecasts JOIN load_series USING (series_id))
SELECT area_code, month, hour, count(*) AS n, avg(b) AS baseline_mae, avg(a) AS augmented_mae,
       sqrt(avg(b * b)) AS baseline_rmse, sqrt(avg(a * a)) AS augmented_rmse,
       avg(CASE WHEN a < b THEN 1.0 ELSE 0.0 END) AS augmented_wins
FROM e GROUP BY CUBE (area_code, month, hour)"""
WEATHER_GAIN_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL}),
w AS (SELECT run_id, series_id,
             max(CASE WHEN model = 'baseline' THEN mae END) AS b_mae,
             max(CASE WHEN model = 'augmented' THEN mae END) AS a_mae,
             max(CASE WHEN model = 'baseline' THEN rmse END) AS b_rmse,
             max(CASE WHEN model = 'augmented' THEN rmse END) AS a_rmse,
             max(CASE WHEN model = 'baseline' THEN r2 END) AS b_r2,
             max(CASE WHEN model = 'augmented' THEN r2 END) AS a_r2
      FROM m GROUP BY run_id, series_id)
SELECT run_id, series_id,
       CASE WHEN b_mae <> 0 THEN 100 * (a_mae - b_mae) / b_mae END AS mae_change_pct,
       CASE WHEN b_rmse <> 0 THEN 100 * (a_rmse - b_rmse) / b_rmse END AS rmse_change_pct,
       a_r2 - b_r2 AS r2_change
FROM w"""
ALIGN_PREDICTIONS_SQL = """
SELECT a.run_id, a.series_id, a.ts, a.actual, a.baseline_pred, b.augmented_pred
FROM forecasts a JOIN forecasts b
  ON a.run_id = b.run_id AND a.series_id = b.series_id AND a.ts = b.ts"""
ABSOLUTE_ERRORS_SQL = """
SELECT *, abs(actual - baseline_pred) AS baseline_abs_error,
       abs(actual - augmented_pred) AS augmented_abs_error FROM forecasts"""
LATEST_ROWS_SQL = """
SELECT run_id, series_id, ts, actual, baseline_pred, augmented_pred FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, series_id
                               ORDER BY ts DESC, actual DESC, baseline_pred DESC,
                                        augmented_pred DESC) AS rn
  FROM forecasts) WHERE rn <= 168"""
LATEST_WEEK_TRACES_SQL = f"""
WITH l AS ({LATEST_ROWS_SQL})
SELECT run_id, series_id, ts, 'Actual' AS trace, actual AS value FROM l
UNION ALL SELECT run_id, series_id, ts, 'Baseline', baseline_pred FROM l
UNION ALL SELECT run_id, series_id, ts, 'Augmented', augmented_pred FROM l"""
ERROR_TRACES_SQL = """
SELECT run_id, series_id, ts, 'Baseline' AS trace, abs(actual - baseline_pred) AS abs_error
FROM forecasts
UNION ALL SELECT run_id, series_id, ts, 'Augmented', abs(actual - augmented_pred) FROM forecasts"""
SORTED_FORECASTS_SQL = "SELECT * FROM forecasts ORDER BY run_id, series_id, ts"
PREDICTIONS_ROUNDTRIP_SQL = "SELECT * FROM forecasts"
PREDICTION_REPORT_JOB_SQL = f"""
SELECT 'latest_week' AS chart, * FROM ({LATEST_WEEK_TRACES_SQL})
UNION ALL SELECT 'abs_error' AS chart, * FROM ({ERROR_TRACES_SQL})"""
ERRORS_BY_WEATHER_SQL = f"""
WITH {NEAREST_STATION_CTE}, hours AS ({WEATHER_DEDUPE_SQL}),
judged AS (
  SELECT f.*, CASE WHEN h.temperature IS NULL THEN 'unknown' WHEN is_extreme_heat = 1 THEN 'heat'
                   WHEN is_extreme_cold = 1 THEN 'cold' ELSE 'normal' END AS condition
  FROM forecasts f LEFT JOIN nearest n ON f.series_id = n.series_id
  LEFT JOIN hours h ON h.station_id = n.station_id AND h.ts = f.ts)
""" + " UNION ALL ".join(
    f"SELECT condition, '{m}' AS model, {_metrics_select(m + '_pred')} FROM judged GROUP BY condition"
    for m in ("baseline", "augmented"))
