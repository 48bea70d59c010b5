"""Weather flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadcast.schema import COLD_THRESHOLD_C, HEAT_THRESHOLD_C


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls included, pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def extreme_heat(temp: Column | str, threshold: float = HEAT_THRESHOLD_C) -> Column:
    """1 when temperature >= threshold, else 0; null and NaN give 0.

    Spark orders NaN above every number, so NaN is turned to null first.
    """
    return F.coalesce((nan_to_null(temp) >= threshold).cast("int"), F.lit(0))


def extreme_cold(temp: Column | str, threshold: float = COLD_THRESHOLD_C) -> Column:
    """1 when temperature <= threshold, else 0; null and NaN give 0."""
    return F.coalesce((nan_to_null(temp) <= threshold).cast("int"), F.lit(0))
