"""Streaming jobs over a folder of tables, run until every available row is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcast.sources.tables import scratch_path, stream_table
from loadcast.streaming import jobs as J


def load_clean_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean the feed as a stream into a table kept current in place; return that table."""
    work = work_dir or scratch_path(spark, "load_clean_stream")
    readings = stream_table(spark, data_dir, "load_readings", max_files_per_trigger)
    J.start_load_clean(readings, f"{work}/clean", f"{work}/_checkpoint")
    return J.read_clean_table(spark, f"{work}/clean")


def base_features_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep base features current as readings arrive; return the feature table."""
    work = work_dir or scratch_path(spark, "base_features_stream")
    readings = stream_table(spark, data_dir, "load_readings", max_files_per_trigger)
    J.start_load_clean(readings, f"{work}/clean", f"{work}/_checkpoint",
                       features_path=f"{work}/features")
    return J.read_feature_table(spark, f"{work}/features")


def weather_feature_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Station weather features appended as reports arrive; return the feature table."""
    work = work_dir or scratch_path(spark, "weather_feature_stream")
    obs = stream_table(spark, data_dir, "weather_obs", max_files_per_trigger)
    J.start_weather_features(obs, f"{work}/features", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/features")


def forecast_metrics_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-model error metrics kept in the state store as forecasts arrive; return them."""
    work = work_dir or scratch_path(spark, "forecast_metrics_stream")
    fc = stream_table(spark, data_dir, "forecasts", max_files_per_trigger)
    J.start_forecast_metrics(fc, f"{work}/metrics", f"{work}/_checkpoint")
    return J.read_forecast_metrics(spark, f"{work}/metrics")
