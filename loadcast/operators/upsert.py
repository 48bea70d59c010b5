"""A stored table of minimum values by key, kept by merges that only ever add files.

The clean series table holds, for each (series_id, ts), the smallest valid load seen so far.
New readings can only add a key or lower a value, so a merge appends just the rows that do, and
:func:`read_minimum` takes the smallest per key. Stored files are never replaced: a write that
stops halfway loses nothing, and applying its batch again adds what is missing. Batches may come
in any order and more than once.

:func:`compact` writes the table anew with one row for each key and then makes that copy the
current one by a single rename. Until then readers and writers use the files before it, so it may
stop at any point. A table's files lie in its folder ``generation=N`` with the highest N, in
folders by a hash bucket of the series key and by quarter. A merge reads only the buckets and
quarters that its batch touches, and a reader of some dates only their quarters.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.schema import SERIES, TS, VALUE

BUCKET = "bucket"
BUCKET_COUNT = "bucket_count"
QUARTER = "quarter_no"
PLACES = [BUCKET_COUNT, BUCKET, QUARTER]


def bucket_of(keys: Sequence[str], n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def quarter_of(ts: F.Column) -> F.Column:
    """Quarters since the year 0, the folder in which a row lies."""
    return F.year(ts) * 4 + F.quarter(ts) - 1


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the path holds files. Any other failure to read it is raised, never taken for absence."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        # The second is what a first write leaves that stopped before its end.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def check_buckets(stored: DataFrame, n_buckets: int) -> None:
    """Raise ValueError if the table was written with another number of buckets."""
    row = stored.select(BUCKET_COUNT).first() if BUCKET_COUNT in stored.columns else (None,)
    if row is not None and row[0] != n_buckets:
        raise ValueError(f"the stored table has {row[0]} buckets, not {n_buckets}")


def latest_number(spark: SparkSession, path: str, name: str) -> int:
    """The highest N of the folders ``name=N`` in ``path``, 0 if there is none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max((int(n.split("=")[1]) for n in names if re.fullmatch(rf"{name}=\d+", n)), default=0)


def publish(rows: DataFrame, path: str, name: str, partitions: Sequence[str] = ()) -> str:
    """Write rows as the folder ``name=N`` of ``path`` with the next N, which appears whole, by one rename."""
    spark = rows.sparkSession
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    hidden = f"{path}/_{name}-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(*partitions).parquet(hidden)
    visible = f"{path}/{name}={latest_number(spark, path, name) + 1}"
    files = make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(make(hidden), make(visible)):
        raise OSError(f"{hidden} could not be renamed to {visible}")
    return visible


def current_files(spark: SparkSession, path: str) -> str:
    """The folder with the table's current files. After :func:`compact` it has one row for each key."""
    return f"{path}/generation={max(1, latest_number(spark, path, 'generation'))}"


def find_changes(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str] = (SERIES, TS),
                 value: str = VALUE, bucket_keys: Sequence[str] = (SERIES,), n_buckets: int = 64) -> DataFrame:
    """The rows of ``batch`` that add a key to the stored table (``is_new``) or lower its value.

    The last key is a time. Raises ValueError if the table has another number of buckets.
    """
    last = keys[-1]
    updates = (batch.groupBy(*keys).agg(F.min(value).alias(value))
               .withColumns({BUCKET_COUNT: F.lit(n_buckets), BUCKET: bucket_of(bucket_keys, n_buckets),
                             QUARTER: quarter_of(F.col(last))})).checkpoint()
    folder = current_files(spark, path)
    if not table_exists(spark, folder):
        return updates.withColumn("is_new", F.lit(True))
    table = spark.read.parquet(folder)
    check_buckets(table, n_buckets)
    buckets, quarters, low, high = updates.agg(
        F.collect_set(BUCKET), F.collect_set(QUARTER), F.min(last).cast("string"), F.max(last).cast("string")).first()
    kind = updates.schema[last].dataType
    stored = (table.where(F.col(BUCKET).isin(buckets) & F.col(QUARTER).isin(quarters)
                          & F.col(last).between(F.lit(low).cast(kind), F.lit(high).cast(kind)))
              .groupBy(*keys).agg(F.min(value).alias("_stored")))
    return (updates.join(stored, list(keys), "left").where(F.col("_stored").isNull() | (F.col(value) < F.col("_stored")))
            .withColumn("is_new", F.col("_stored").isNull()).select(*updates.columns, "is_new").checkpoint())


def append_changes(spark: SparkSession, path: str, changes: DataFrame, keys: Sequence[str] = (SERIES, TS)) -> None:
    """Add what :func:`find_changes` found to the stored table."""
    (changes.drop("is_new").hint("rebalance", BUCKET).sortWithinPartitions(*PLACES, *keys)
     .write.mode("append").partitionBy(*PLACES).parquet(current_files(spark, path)))


def merge_min(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str] = (SERIES, TS),
              value: str = VALUE, bucket_keys: Sequence[str] = (SERIES,), n_buckets: int = 64) -> DataFrame:
    """Upsert ``batch`` (clean rows) into the table at ``path``, keeping the minimum value; return what changed."""
    changes = find_changes(spark, path, batch, keys, value, bucket_keys, n_buckets)
    if not changes.isEmpty():
        append_changes(spark, path, changes, keys)
    return changes


def read_minimum(spark: SparkSession, path: str, keys: Sequence[str] = (SERIES, TS), value: str = VALUE,
                 only: F.Column | None = None) -> DataFrame:
    """The table that :func:`merge_min` keeps: keys and smallest value, where ``only`` holds.

    ``only`` may test the keys and the folders' columns, so that just the files in question are read.
    """
    rows = spark.read.parquet(current_files(spark, path))
    return (rows if only is None else rows.where(only)).groupBy(*keys).agg(F.min(value).alias(value))


def in_quarters(start, end) -> F.Column:
    """True in the folders of the quarters from ``start`` through ``end``, two dates."""
    return F.col(QUARTER).between(*[day.year * 4 + (day.month - 1) // 3 for day in (start, end)])


def compact(spark: SparkSession, path: str, keys: Sequence[str] = (SERIES, TS), value: str = VALUE,
            bucket_keys: Sequence[str] = (SERIES,)) -> str:
    """Merge the table's files into few, with one row for each key, and return their folder.

    The new files become current by one rename. Merges must wait meanwhile. Earlier generations are
    left for readers that still use them; nothing reads them later.
    """
    folder = current_files(spark, path)
    if not table_exists(spark, folder):
        raise ValueError(f"no table to compact in {path}")
    n_buckets = spark.read.parquet(folder).select(BUCKET_COUNT).first()[0]
    rows = read_minimum(spark, path, keys, value).withColumns(
        {BUCKET_COUNT: F.lit(n_buckets), BUCKET: bucket_of(bucket_keys, n_buckets), QUARTER: quarter_of(F.col(keys[-1]))})
    return publish(rows.hint("rebalance", BUCKET).sortWithinPartitions(*PLACES, *keys), path, "generation", PLACES)
