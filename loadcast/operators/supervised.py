"""Training tables, chronological splits and feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.schema import AUGMENTED_FEATURES, FEATURE_SETS, LABEL, SERIES, TS


def complete_case(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """True where every column is neither null nor NaN."""
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in columns:
        ok = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def supervised_table(enriched: DataFrame, features: Sequence[str] = AUGMENTED_FEATURES,
                     keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Rows whose label and every feature are present: keys, ts, date, label, features.

    This removes each series' warm-up rows (fewer than 168 earlier rows) and its
    last row (no label), so a series of n rows keeps max(n - 169, 0) when no
    hour is repeated.
    """
    return (enriched.where(complete_case(enriched, [LABEL, *features]))
            .select(*keys, TS, "date", LABEL, *features))


def project_features(df: DataFrame, feature_set: str | Sequence[str],
                     keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """keys, ts, date, label and one named or listed feature set, in order."""
    cols = FEATURE_SETS[feature_set] if isinstance(feature_set, str) else list(feature_set)
    return df.select(*keys, TS, "date", LABEL, *cols)


def _check_ratio(test_ratio: float) -> float:
    r = float(test_ratio)
    if not 0.0 < r < 1.0:
        raise ValueError(f"test_ratio must lie strictly between 0 and 1, got {test_ratio}")
    return r


def chronological_split(df: DataFrame, test_ratio: float = 0.2,
                        keys: Sequence[str] = (SERIES,), col: str = "split") -> DataFrame:
    """Adds ``split``: 'train' when the row's rank r in its series gives r/(n-1) < 1 - ratio.

    r counts the series' rows with a smaller ts, so rows with equal ts share it;
    the comparison is in doubles, and a one-row series is train. Ranking is per
    series, so the sort is partitioned by the series keys.
    """
    r = _check_ratio(test_ratio)
    w = Window.partitionBy(*keys).orderBy(TS)
    return df.withColumn(
        col, F.when(F.percent_rank().over(w) < F.lit(1.0 - r), "train").otherwise("test"))


def chronological_split_blocked(df: DataFrame, test_ratio: float = 0.2,
                                keys: Sequence[str] = (SERIES,), col: str = "split") -> DataFrame:
    """:func:`chronological_split` for series too long for one task; the same split.

    A row's rank is the number of its series' rows with a smaller ts. It is
    found from counts: rows per (series, ts), summed per (series, day); the
    days before a row's day are summed by a window over days (a series has
    few days), the earlier hours of its own day by a window per series and
    day. ``rank / (n - 1)`` is compared in doubles, exactly as ``percent_rank``
    does. No task ever holds more than one series-day; the split reaches the
    rows by a join on (series, ts).
    """
    r = _check_ratio(test_ratio)
    per_ts = df.groupBy(*keys, TS).agg(F.count(F.lit(1)).alias("_c")).withColumn("_day", F.to_date(TS))
    per_day = per_ts.groupBy(*keys, "_day").agg(F.sum("_c").alias("_d"))
    days_before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*keys)
    per_day = per_day.select(*keys, "_day",
                             F.coalesce(F.sum("_d").over(days_before), F.lit(0)).alias("_off"),
                             F.sum("_d").over(totals).alias("_n"))
    hours_before = Window.partitionBy(*keys, "_day").orderBy(TS).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_ts.join(per_day, [*keys, "_day"]).select(
        *keys, TS, "_n",
        (F.col("_off") + F.coalesce(F.sum("_c").over(hours_before), F.lit(0))).alias("_before"))
    pr = F.when(F.col("_n") > 1, F.col("_before").cast("double") / (F.col("_n") - 1).cast("double")
                ).otherwise(F.lit(0.0))
    split = ranked.select(*keys, TS, F.when(pr < F.lit(1.0 - r), "train").otherwise("test").alias(col))
    return df.join(split, [*keys, TS])


def global_cutoff(df: DataFrame, test_ratio: float = 0.2):
    """The last training time when all rows share one cut-off over their distinct times.

    The distinct time value with i smaller ones is a training time when
    i/(m-1) < 1 - ratio. Only distinct hours are ranked; their number is set by
    the time span, not by the number of series or rows. Returns None when there
    are no rows.
    """
    r = _check_ratio(test_ratio)
    times = df.select(TS).distinct()
    ranked = times.withColumn("_pr", F.percent_rank().over(Window.orderBy(TS)))
    return ranked.where(F.col("_pr") < F.lit(1.0 - r)).agg(F.max(TS)).first()[0]


def global_cutoff_split(df: DataFrame, test_ratio: float = 0.2, col: str = "split") -> DataFrame:
    """Adds ``split`` from one shared cut-off, so no test hour trains elsewhere."""
    cutoff = global_cutoff(df, test_ratio)
    if cutoff is None:
        return df.withColumn(col, F.lit("test"))
    lit = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return df.withColumn(col, F.when(F.col(TS) <= lit, "train").otherwise("test"))


def feature_array(features: Sequence[str]) -> F.Column:
    """The features as one ordered ``array<double>``; integers convert exactly."""
    return F.array(*[F.col(c).cast("double") for c in features])
