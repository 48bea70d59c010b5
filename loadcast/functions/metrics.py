"""Error metrics as mergeable sums.

MAE, RMSE and R-squared are computed from five sums per group, so they can be
aggregated partially on each partition, combined after a shuffle of one row per
group and partition, and updated incrementally by a streaming aggregation.
R-squared is ``1 - mean squared error / population variance of the actual
value``; it may be negative and is null when the variance is zero or there are
no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_sums(actual: str, predicted: str) -> list[Column]:
    """Aggregate expressions: n, sum |e|, sum e^2, and the mean and M2 of actual."""
    e = F.col(actual) - F.col(predicted)
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(e)).alias("sum_abs"),
        F.sum(e * e).alias("sum_sq"),
        F.avg(actual).alias("mean_actual"),
        F.var_pop(actual).alias("var_actual"),
    ]


def metrics_from_sums(prefix: str = "") -> dict[str, Column]:
    """mae, rmse and r2 from the columns that :func:`error_sums` produces, named with ``prefix``."""
    n = F.col(f"{prefix}n").cast("double")
    mse = F.col(f"{prefix}sum_sq") / n
    var = F.col(f"{prefix}var_actual")
    return {
        "mae": F.col(f"{prefix}sum_abs") / n,
        "rmse": F.sqrt(mse),
        "r2": F.when((n > 0) & (var > 0), F.lit(1.0) - mse / var),
    }
