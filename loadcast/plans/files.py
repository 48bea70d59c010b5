"""The baseline-versus-weather comparison on a user's own load and weather CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.functions.parse import wall_clock
from loadcast.operators import features as FE
from loadcast.operators import supervised as S
from loadcast.operators import weather as W
from loadcast.operators.cleaning import clean_load_in_range
from loadcast.plans.training import compare_models, comparison_report, export_predictions, stored
from loadcast.schema import DEFAULT_END, DEFAULT_START, DEFAULT_TEST_RATIO, MEASURE_NAMES, SERIES, STATION, TS, WEATHER_FEATURES
from loadcast.sources.tables import scratch_path
from loadcast.sources.text import read_load_csv, write_json_report, write_text_table


def read_weather_csv(spark: SparkSession, path: str, time_col: str = "Datetime") -> DataFrame:
    """ts and the weather features that a CSV file with a header row has; unreadable values are null."""
    raw = spark.read.option("header", "true").csv(path)
    if time_col not in raw.columns:
        raise ValueError(f"weather file has no {time_col!r} column: {raw.columns}")
    return raw.select(wall_clock(time_col).alias(TS), *[
        F.col(c).try_cast("double").alias(c) for c in WEATHER_FEATURES if c in raw.columns]).where(F.col(TS).isNotNull())


def read_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Station weather features from a folder of CSV files whose columns differ from station to station.

    Each file has a header row with station_id, a time column (``time``, or else ``date``) and some of the raw
    measures, in any order; other columns are ignored. A measure without a column is 0.0 in all rows of
    its file, temperature too; a delivered one keeps its nulls. Rows without a readable time are left
    out. Raises ValueError if a file has no time column, or if there is no row at all. Files are read
    together with all others that have the same header, however many there are.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.monotonically_increasing_id().alias("line"))
    headers = (lines.where("at = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    parts = []
    for header, files in headers:
        columns = spark.read.option("header", "true").csv(files[0]).columns
        try:
            W.resolve_time_column(spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns)))
        except ValueError as error:
            raise ValueError(f"{files[0]}: {error}") from None
        rows = spark.read.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns])).option(
            "header", "true").csv(files)
        measures = [c for c in MEASURE_NAMES if c in columns]
        typed = rows.withColumns({c: F.col(c).try_cast("double") for c in measures} | {
            STATION: F.col(STATION).try_cast("bigint")})
        parts.append(W.conform_weather(W.station_weather_features(typed), measures))
    if not parts or (found := reduce(DataFrame.unionByName, parts)).isEmpty():
        raise ValueError(f"no weather row in {folder}")
    return found


def compare_files(spark: SparkSession, load_path: str, weather_path: str | None = None,
                  output_dir: str | None = None, start_date=DEFAULT_START, end_date=DEFAULT_END,
                  test_ratio: float = DEFAULT_TEST_RATIO) -> DataFrame:
    """Compare both models on one region's load file, with weather matched on time alone.

    The load file has the columns Datetime and one other of any name, else ValueError is raised; the
    weather file has Datetime and any of the nine weather features. Writes ``predictions`` and
    ``report`` to ``output_dir`` and returns one row per model: error, row counts, and n_weather,
    the number of rows whose hour is in the weather file.
    """
    feed, target = read_load_csv(spark, load_path)
    load = clean_load_in_range(feed.withColumn(SERIES, F.lit(0).cast("bigint")), start_date, end_date, "Datetime", target)
    weather = None if weather_path is None else read_weather_csv(spark, weather_path)
    enriched = W.join_weather(FE.add_base_features(load), None, weather, start_date, end_date)
    rows = stored(S.chronological_split(S.supervised_table(enriched), test_ratio))
    result = compare_models(rows, persist=False)
    out = output_dir or scratch_path(spark, "comparison")
    write_text_table(export_predictions(result.scored).drop(SERIES), f"{out}/predictions")
    write_json_report(comparison_report(result.metrics, start_date, end_date), f"{out}/report")
    n_weather = 0 if weather is None else rows.join(weather, TS, "left_semi").count()
    return result.metrics.withColumn("n_weather", F.lit(n_weather).cast("bigint"))
