"""Random-forest regressors on named feature sets.

Each model is a Spark ML ``Pipeline`` of a ``VectorAssembler`` and a
``RandomForestRegressor`` (50 trees, depth 8, seed 42, other settings at
their defaults). Fitting is distributed: tasks compute split statistics over
their partitions and only the trees reach the driver.

The forest's random draws depend on how the training rows are partitioned,
so training rows are hash-partitioned by series and time into a fixed number
of partitions and sorted within them by all their columns; the same rows
then give the same model.
Test rows are scored from their own features only; no prediction is fed back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame

from loadcast.schema import FOREST_DEPTH, FOREST_SEED, FOREST_TREES, LABEL, SERIES, TS


#: Kinds of regression model, with their settings.
REGRESSORS = {
    "random_forest": lambda **columns: RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
                                                             seed=FOREST_SEED, **columns),
    "boosted_trees": lambda **columns: GBTRegressor(maxIter=20, maxDepth=5, seed=FOREST_SEED, **columns),
    "linear": lambda **columns: LinearRegression(**columns),
}


def regression_pipeline(kind: str, features: Sequence[str], name: str = "model", label: str = LABEL) -> Pipeline:
    """Assembler plus a model of one of the ``REGRESSORS``; outputs as :func:`forest_pipeline`."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=f"{name}_features", handleInvalid="error")
    return Pipeline(stages=[assembler, REGRESSORS[kind](
        featuresCol=f"{name}_features", labelCol=label, predictionCol=f"{name}_pred")])


def forest_pipeline(features: Sequence[str], name: str = "model", trees: int = FOREST_TREES,
                    depth: int = FOREST_DEPTH, seed: int = FOREST_SEED,
                    label: str = LABEL) -> Pipeline:
    """Assembler plus forest; outputs ``{name}_features`` and ``{name}_pred``."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=f"{name}_features",
                                handleInvalid="error")
    forest = RandomForestRegressor(featuresCol=f"{name}_features", labelCol=label,
                                   predictionCol=f"{name}_pred", numTrees=trees,
                                   maxDepth=depth, seed=seed)
    return Pipeline(stages=[assembler, forest])


def layout_partitions(n_rows: int, rows_per_partition: int = 40_000, most: int = 48,
                      largest_partition: int = 1_000_000) -> int:
    """Training partitions for ``n_rows`` rows: about ``rows_per_partition`` each, up to ``most``.

    Small fits then run as few tasks (per-level overhead dominates them), large
    fits spread over the cluster. For every level of the trees each partition
    shuffles the split statistics of all nodes, however few rows it has, so
    larger fits get larger partitions, and more of them only beyond
    ``largest_partition`` rows each. The count depends only on the row count, not on
    session settings, so the same rows give the same layout and the same forest.
    """
    n = int(n_rows)
    return max(1, min(-(-n // rows_per_partition), most), -(-n // largest_partition))


def fits_at_once(n_rows: int, most: int, rows_held: int = 4_000_000) -> int:
    """How many of ``most`` fits over ``n_rows`` rows each should run side by side, at least 1.

    A fit holds its rows in executor memory and reads them for every level of the trees. Small fits
    leave task slots idle, so several run together. A large one keeps the cluster busy alone, and
    others beside it would push its rows out to disk; so together they hold at most ``rows_held``.
    """
    return max(1, min(most, rows_held // max(1, int(n_rows))))


def stable_layout(df: DataFrame, partitions: int, keys: Sequence[str] = (SERIES,)) -> DataFrame:
    """Hash-partition by keys and time, then sort within partitions, for repeatable fits.

    The sort runs over every column, not only keys and time: an hour with
    several weather reports gives several rows with equal keys, and the forest's
    per-row bootstrap draws would otherwise depend on the order those ties
    arrive in. Rows equal in every column are interchangeable, so the layout,
    and with it the forest, depends only on the rows.
    """
    rest = [c for c in df.columns if c not in (*keys, TS)]
    return df.repartition(partitions, *keys, TS).sortWithinPartitions(*keys, TS, *rest)


def fit_forest(train: DataFrame, features: Sequence[str], name: str = "model",
               partitions: int | None = None, keys: Sequence[str] = (SERIES,),
               kind: str = "random_forest", **forest) -> PipelineModel:
    """Fit one forest, or a model of another ``kind``, on the training rows."""
    if partitions is None:
        partitions = layout_partitions(train.count())
    cols = [*keys, TS, LABEL, *features]
    pipeline = forest_pipeline(features, name, **forest) if kind == "random_forest" else regression_pipeline(
        kind, features, name)
    return pipeline.fit(stable_layout(train.select(*cols), partitions, keys))


def score(model: PipelineModel, rows: DataFrame, name: str = "model") -> DataFrame:
    """Rows with ``{name}_pred`` added; the assembled vector is dropped."""
    return model.transform(rows).drop(f"{name}_features")
