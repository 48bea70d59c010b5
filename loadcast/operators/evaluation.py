"""Forecast error metrics and report tables over prediction rows.

Prediction rows carry ``actual`` and one ``*_pred`` column per model. Metrics
for all models come from one aggregation over the rows (partial sums per
partition, then one small row per group and partition through the shuffle),
and are then turned into one row per model.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.functions.metrics import error_sums, metrics_from_sums
from loadcast.operators.cleaning import latest_rows

MODELS = {"baseline": "baseline_pred", "augmented": "augmented_pred"}
METRIC_COLUMNS = ["n", "mae", "rmse", "r2"]


def _sums(models: Mapping[str, str], actual: str) -> list[F.Column]:
    out = []
    for model, pred in models.items():
        for c, name in zip(error_sums(actual, pred), SUM_NAMES):
            out.append(c.alias(f"{model}__{name}"))
    return out


SUM_NAMES = ["n", "sum_abs", "sum_sq", "mean_actual", "var_actual"]


def metric_sums(preds: DataFrame, group: Sequence[str] = (), models: Mapping[str, str] = MODELS,
                actual: str = "actual") -> DataFrame:
    """One row per group with mergeable error sums of every model (``{model}__n`` ...)."""
    return preds.groupBy(*group).agg(*_sums(models, actual))


def metrics_from_model_sums(agg: DataFrame, group: Sequence[str] = (),
                            models: Mapping[str, str] = MODELS) -> DataFrame:
    """Turn :func:`metric_sums` output into one row per group and model."""
    rows = []
    for model in models:
        values = metrics_from_sums(f"{model}__")
        rows.append(F.struct(F.lit(model).alias("model"), F.col(f"{model}__n").alias("n"),
                             *[c.alias(n) for n, c in values.items()]))
    out = agg.select(*group, F.inline(F.array(*rows)))
    return out.where(F.col("n") > 0) if group else out


def additive_sums(preds: DataFrame, group: Sequence[str], models: Mapping[str, str] = MODELS,
                  actual: str = "actual") -> DataFrame:
    """Per group, what merges exactly across groups: n, sums of errors, and mean, variance and range of actual."""
    a = F.col(actual)
    cols = [F.count(F.lit(1)).alias("n"), F.avg(a).alias("mean"), F.var_pop(a).alias("var"),
            F.min(a).alias("least"), F.max(a).alias("most")]
    for model, pred in models.items():
        e = a - F.col(pred)
        cols += [F.sum(F.abs(e)).alias(f"{model}__sum_abs"), F.sum(e * e).alias(f"{model}__sum_sq")]
    return preds.groupBy(*group).agg(*cols)


def metrics_from_additive(sums: DataFrame, group: Sequence[str],
                          models: Mapping[str, str] = MODELS) -> DataFrame:
    """Merge :func:`additive_sums` rows per ``group`` and turn them into one row per model.

    Variances are merged around the common mean, not from squares, so a large constant load
    has none, and its R2 is null.
    """
    whole = Window.partitionBy(*group)
    centre = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    names = ["n"] + [f"{m}__{k}" for m in models for k in ("sum_abs", "sum_sq")]
    merged = (sums.withColumn("spread", F.col("n") * (F.col("var") + (F.col("mean") - centre) ** 2))
              .groupBy(*group).agg(*[F.sum(c).alias(c) for c in names], F.sum("spread").alias("spread"),
                                   F.min("least").alias("least"), F.max("most").alias("most")))
    n = F.col("n").cast("double")
    rows = []
    for model in models:
        squares = F.col(f"{model}__sum_sq")
        r2 = F.when((F.col("most") > F.col("least")) & (F.col("spread") > 0), F.lit(1.0) - squares / F.col("spread"))
        rows.append(F.struct(F.lit(model).alias("model"), F.col("n"), (F.col(f"{model}__sum_abs") / n).alias("mae"),
                             F.sqrt(squares / n).alias("rmse"), r2.alias("r2")))
    return merged.select(*group, F.inline(F.array(*rows)))


def model_metrics(preds: DataFrame, group: Sequence[str] = (), models: Mapping[str, str] = MODELS,
                  actual: str = "actual") -> DataFrame:
    """One row per group and model: group columns, model, n, mae, rmse, r2."""
    return metrics_from_model_sums(metric_sums(preds, group, models, actual), group, models)


def weather_gain(metrics: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: percent change of MAE and RMSE from baseline to augmented, and R2 change.

    Negative error changes mean weather helped. A zero baseline error gives null.
    """
    def pick(model, m):
        return F.max(F.when(F.col("model") == model, F.col(m)))

    wide = metrics.groupBy(*group).agg(
        *[pick(mod, m).alias(f"{mod}_{m}") for mod in ("baseline", "augmented")
          for m in ("mae", "rmse", "r2")])

    def pct(m):
        base, aug = F.col(f"baseline_{m}"), F.col(f"augmented_{m}")
        return F.when(base != 0, F.lit(100.0) * (aug - base) / base)

    return wide.select(*group, pct("mae").alias("mae_change_pct"),
                       pct("rmse").alias("rmse_change_pct"),
                       (F.col("augmented_r2") - F.col("baseline_r2")).alias("r2_change"))


def absolute_errors(preds: DataFrame, models: Mapping[str, str] = MODELS,
                    actual: str = "actual") -> DataFrame:
    """Adds ``{model}_abs_error = |actual - prediction|`` for each model."""
    return preds.withColumns({f"{m}_abs_error": F.abs(F.col(actual) - F.col(p))
                              for m, p in models.items()})


def latest_forecast_rows(preds: DataFrame, n: int = 168,
                         group: Sequence[str] = ("run_id", "series_id")) -> DataFrame:
    """The last ``n`` rows of each run and series; equal-ts ties keep the larger values."""
    return latest_rows(preds, group, n, order=("ts", "actual", "baseline_pred", "augmented_pred"))


def long_traces(df: DataFrame, ids: Sequence[str], traces: Mapping[str, str],
                value_name: str) -> DataFrame:
    """Unpivot to one row per input row and trace: ids, ``trace``, ``value_name``."""
    return df.select(*ids, *[F.col(c).alias(t) for t, c in traces.items()]).unpivot(
        list(ids), list(traces), "trace", value_name)


def latest_week_traces(preds: DataFrame, n: int = 168,
                       ids: Sequence[str] = ("run_id", "series_id", "ts")) -> DataFrame:
    """Actual, Baseline and Augmented traces of the latest ``n`` rows per run and series."""
    latest = latest_forecast_rows(preds, n, ids[:-1])
    return long_traces(latest, ids, {"Actual": "actual", "Baseline": "baseline_pred",
                                     "Augmented": "augmented_pred"}, "value")


def error_traces(preds: DataFrame, ids: Sequence[str] = ("run_id", "series_id", "ts"),
                 value_name: str = "abs_error") -> DataFrame:
    """Baseline and Augmented absolute-error traces of every row."""
    errs = absolute_errors(preds)
    return long_traces(errs, ids, {"Baseline": "baseline_abs_error",
                                   "Augmented": "augmented_abs_error"}, value_name)


def align_predictions(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner match of two models' outputs on keys; ``actual`` from the left side.

    A key held k times on each side gives k*k rows.
    """
    return left.join(right.drop("actual"), list(keys), "inner")


def gain_intervals(preds: DataFrame, group: Sequence[str] = ("run_id", "series_id"), level: float = 0.95,
                   draws: int = 4000) -> DataFrame:
    """Per group: n_days, mae_change (augmented less baseline MAE) and an interval, low to high, for it.

    Errors of one day are alike, so whole days are drawn again, with replacement, and the change is
    taken over the rows drawn. low and high leave out half of the rest of ``level`` on each side. If both
    lie below zero, the gain from weather is more than chance. Rows are summed up per day first, so a
    group has one short row for each calendar day. Draws depend on the group alone, so reruns agree.
    """
    change = F.abs(F.col("actual") - F.col("augmented_pred")) - F.abs(F.col("actual") - F.col("baseline_pred"))
    days = preds.groupBy(*group, F.to_date("ts").alias("_day")).agg(
        F.sum(change.cast("decimal(28, 12)")).cast("double").alias("_sum"),  # exact, whatever the row order
        F.count("*").cast("double").alias("_n"))

    def interval(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_day")
        sums, n, days = rows["_sum"].to_numpy(), rows["_n"].to_numpy(), len(rows)
        draw = np.random.default_rng(zlib.crc32(repr(tuple(map(str, key))).encode()))
        found = []
        for _ in range(0, draws, 500):
            times = draw.multinomial(days, np.full(days, 1 / days), 500)
            found.append((times @ sums) / (times @ n))
        low, high = np.quantile(np.concatenate(found), [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
        whole = sums.sum() / n.sum()
        if days == 1:
            low = high = whole
        return pd.DataFrame([[*key, days, whole, low, high]])

    keys = ", ".join(f"{c} {preds.schema[c].dataType.simpleString()}" for c in group)
    return days.groupBy(*group).applyInPandas(
        interval, f"{keys}, n_days bigint, mae_change double, low double, high double")
