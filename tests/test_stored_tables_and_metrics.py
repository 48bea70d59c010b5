"""Stored tables refuse what would lose or double rows; merged metrics equal direct ones."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadcast.operators import evaluation as EV
from loadcast.operators.model import fits_at_once, layout_partitions
from loadcast.operators.upsert import merge_min, table_exists
from loadcast.operators.weather import join_weather
from loadcast.plans import load
from loadcast.schema import WEATHER_FEATURES
from loadcast.sources.tables import stream_table
from loadcast.sources.text import read_text_table, write_text_table
from tests.helpers import ramp


def test_unreadable_table_is_not_taken_for_none(spark, scratch):
    assert not table_exists(spark, f"{scratch}/none")
    spark.range(3).selectExpr("'x' as v").write.text(f"{scratch}/other")
    with pytest.raises(Exception):
        table_exists(spark, f"{scratch}/other")


def test_other_bucket_count_is_refused(spark, scratch):
    rows = ramp(spark, 5).union(ramp(spark, 5, series_id=2)).union(ramp(spark, 5, series_id=3))
    merge_min(spark, f"{scratch}/t", rows, n_buckets=64, value="y")
    with pytest.raises(ValueError, match="buckets"):
        merge_min(spark, f"{scratch}/t", rows, n_buckets=5, value="y")
    merge_min(spark, f"{scratch}/t", rows, n_buckets=64, value="y")
    assert spark.read.parquet(f"{scratch}/t").count() == 15


def test_merged_r2(spark):
    flat = spark.range(600).select((F.col("id") % 7).alias("series_id"), F.lit(5123.7).alias("actual"),
                                   F.lit(5000.0).alias("baseline_pred"), F.lit(5100.0).alias("augmented_pred"))
    merged = EV.metrics_from_additive(EV.additive_sums(flat, ["series_id"]), [])
    assert [r["r2"] for r in merged.collect()] == [None, None]
    tight = flat.withColumn("actual", 1e9 + F.rand(1)).withColumns(
        {"baseline_pred": F.col("actual") + 0.1, "augmented_pred": F.col("actual") - 0.2})
    a = {r["model"]: r["r2"] for r in EV.metrics_from_additive(EV.additive_sums(tight, ["series_id"]), []).collect()}
    b = {r["model"]: r["r2"] for r in EV.model_metrics(tight).collect()}
    assert a == pytest.approx(b, rel=1e-6)


def test_metrics_scan_forecasts_once(spark, data_root):
    preds = spark.read.parquet(f"{data_root}/sf0.001/forecasts.parquet")
    plan = EV.model_metrics(preds, ["run_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_partitions_depend_on_rows_alone():
    assert [layout_partitions(n) for n in (0, 40_000, 40_001, 40_000_000)] == [1, 1, 2, 48]
    assert [layout_partitions(n) for n in (1_600_000, 15_600_000, 94_000_000)] == [40, 48, 94]


def test_large_fits_run_alone():
    assert [fits_at_once(n, 8) for n in (0, 100_000, 1_500_000, 15_600_000)] == [8, 8, 2, 1]


def test_clean_job_checks_the_delivered_columns(spark, scratch):
    feed = spark.createDataFrame([(1, "2018-01-01 00:00:00", "5", "6")], "series_id bigint, datetime string, load_mw string, b_mw string")
    feed.write.parquet(f"{scratch}/two/load_readings.parquet")
    feed.drop("datetime", "b_mw").write.parquet(f"{scratch}/untimed/load_readings.parquet")
    for name in ("two", "untimed"):
        with pytest.raises(ValueError):
            load.load_clean_job(spark, f"{scratch}/{name}")


def test_streams_read_a_folder_of_part_files(spark, data_root, scratch):
    rows = spark.read.parquet(f"{data_root}/sf0.001/forecasts.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/forecasts.parquet")
    query = (stream_table(spark, scratch, "forecasts", 1).writeStream.format("parquet").trigger(availableNow=True)
             .option("checkpointLocation", f"{scratch}/progress").start(f"{scratch}/out"))
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == rows.count()


def test_text_round_trip_is_exact(spark, scratch):
    # Made-up texts that are easily changed on the way.
    texts = [" a ", "", None, "two\nlines", 'a "quoted" \\ one', "x,y", "\ttab"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, run_id string")
    write_text_table(rows, f"{scratch}/t", None)
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("run_id", T.StringType())])
    assert dict(read_text_table(spark, f"{scratch}/t", schema, None).collect()) == dict(enumerate(texts))


def test_weather_of_one_location_joins_on_time(spark):
    rows = ramp(spark, 4)
    weather = rows.where("y < 2").select("ts", *[F.lit(7.0).alias(c) for c in WEATHER_FEATURES])
    joined = join_weather(rows, None, weather).orderBy("ts").collect()
    assert [r[WEATHER_FEATURES[0]] for r in joined] == [7.0, 7.0, 0.0, 0.0]
