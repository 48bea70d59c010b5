"""Parquet tables in a folder, one ``NAME.parquet`` per table, and scratch locations.

Reads always declare the columns they need, so the scan reads only those
columns and type inference never runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loadcast.schema import FORECAST_SCHEMA, LOAD_FEED_SCHEMA, WEATHER_OBS_SCHEMA

DECLARED = {
    "load_readings": LOAD_FEED_SCHEMA,
    "weather_obs": WEATHER_OBS_SCHEMA,
    "forecasts": FORECAST_SCHEMA,
    "load_series": T.StructType(
        [
            T.StructField("series_id", T.LongType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("series_name", T.StringType()),
            T.StructField("target_name", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("tz_name", T.StringType()),
        ]
    ),
    "weather_stations": T.StructType(
        [
            T.StructField("station_id", T.LongType()),
            T.StructField("station_code", T.StringType()),
            T.StructField("station_name", T.StringType()),
            T.StructField("area_code", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("elevation_m", T.DoubleType()),
            T.StructField("tz_name", T.StringType()),
        ]
    ),
    "areas": T.StructType(
        [
            T.StructField("area_code", T.StringType()),
            T.StructField("area_name", T.StringType()),
            T.StructField("tz_name", T.StringType()),
            T.StructField("observes_dst", T.BooleanType()),
        ]
    ),
}
DECLARED["border_stations"] = DECLARED["weather_stations"]
DECLARED["border_obs"] = DECLARED["weather_obs"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str, name: str = "weather_obs") -> DataFrame:
    """Weather reports with the columns that were delivered, of those that are known.

    Stations may name their time column ``date``, and a measure that none of them has may be absent.
    Unlike a declared schema, this tells an absent column from an empty one.
    """
    delivered = spark.read.parquet(table_path(data_dir, name))
    kinds = {f.name: f.dataType for f in DECLARED[name].fields} | {"date": T.StringType()}
    return delivered.select(*[delivered[c].cast(kinds[c]).alias(c) for c in delivered.columns if c in kinds])


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of the folder as a file stream with its declared schema.

    The stream watches the folder for ``NAME.parquet`` files, or, when the table is a folder
    of part files, that folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(data_dir, name), DECLARED[name], max_files_per_trigger)
    reader = spark.readStream.schema(DECLARED[name]).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every parquet file that lands in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise ValueError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach"
        )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location under the shared checkpoint folder for one job's output."""
    return f"{shared_dir(spark)}/loadcast/{name}-{uuid.uuid4().hex[:12]}"
