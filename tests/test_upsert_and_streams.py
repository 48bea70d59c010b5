import datetime as dt
import os

from pyspark.sql import functions as F

from loadcast.operators import cleaning as C
from loadcast.operators.upsert import compact, current_files, merge_min, read_minimum
from loadcast.plans import features, load, training
from loadcast.schema import LOAD_FEED_SCHEMA


def feed_rows(spark, rows):
    """Made-up deliveries: (series, hour, load text, received hour)."""
    data = [(s, (dt.datetime(2018, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S"), v,
             "f.csv", "LKS", dt.datetime(2018, 1, 1) + dt.timedelta(hours=r)) for s, h, v, r in rows]
    return spark.createDataFrame(data, "series_id bigint, datetime string, load_mw string, "
                                       "source_file string, area_code string, received_at timestamp"
                                 ).select(*[f.name for f in LOAD_FEED_SCHEMA.fields])


def batches():
    first = [(1, h, str(100 + h), h) for h in range(0, 200)] + [(2, h, str(h), h) for h in range(0, 50)]
    late = [(1, 5, "1", 300), (1, 250, "7", 300), (2, 10, "bad", 300), (2, 60, "60", 300), (1, 6, "NaN", 300)]
    again = first[:20]
    return [first, late, again]


def test_merge_is_idempotent_and_matches_batch_clean(spark, scratch):
    path = os.path.join(scratch, "clean")
    for rows in batches():
        merge_min(spark, path, C.drop_invalid_readings(C.coerce_load(feed_rows(spark, rows))), n_buckets=4)
    once = sorted(read_minimum(spark, path).collect())
    merge_min(spark, path, C.drop_invalid_readings(C.coerce_load(feed_rows(spark, batches()[1]))), n_buckets=4)
    twice = sorted(read_minimum(spark, path).collect())
    everything = feed_rows(spark, [r for b in batches() for r in b])
    assert once == twice == sorted(C.clean_load(everything).collect())


def part_files(folder):
    return {os.path.join(root, f) for root, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_keeps_stored_files_and_mends_a_stopped_write(spark, scratch):
    path = os.path.join(scratch, "clean")
    first, late, _ = (C.drop_invalid_readings(C.coerce_load(feed_rows(spark, rows))) for rows in batches())
    merge_min(spark, path, first, n_buckets=4)
    before = part_files(path)
    assert merge_min(spark, path, first, n_buckets=4).isEmpty()
    assert part_files(path) == before  # nothing new, nothing written
    # A stopped commit leaves some of a batch's rows in place: here, made up, its first series only.
    merge_min(spark, path, late.where("series_id = 1"), n_buckets=4)
    merge_min(spark, path, late, n_buckets=4)
    assert part_files(path) > before
    assert sorted(read_minimum(spark, path).collect()) == sorted(
        first.union(late).groupBy("series_id", "ts").agg(F.min("y")).collect())


def test_compacted_table_has_one_row_for_each_key_and_can_grow(spark, scratch):
    path = os.path.join(scratch, "clean")
    first, late, _ = (C.drop_invalid_readings(C.coerce_load(feed_rows(spark, rows))) for rows in batches())
    merge_min(spark, path, first, n_buckets=4)
    merge_min(spark, path, late, n_buckets=4)
    assert spark.read.parquet(current_files(spark, path)).count() > read_minimum(spark, path).count()
    expected = sorted(first.union(late).groupBy("series_id", "ts").agg(F.min("y")).collect())
    os.makedirs(os.path.join(path, "_generation-stopped"))  # made up: what a stopped compaction leaves
    files = compact(spark, path)
    assert files == current_files(spark, path)
    assert sorted(spark.read.parquet(files).select("series_id", "ts", "y").collect()) == expected
    assert merge_min(spark, path, late, n_buckets=4).isEmpty()
    lower = late.withColumn("y", F.col("y") - 1000)
    assert merge_min(spark, path, lower, n_buckets=4).count() == lower.count()
    assert read_minimum(spark, path).agg(F.min("y")).first()[0] < -900
    assert spark.read.parquet(compact(spark, path)).count() == len(expected)


def test_jobs_read_only_the_months_they_need_from_the_stored_table(spark, scratch, data_root):
    folder = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "clean")
    merge_min(spark, path, load.valid_readings(spark, folder), n_buckets=4)
    assert sorted(features.base_features(spark, folder, clean_path=path).collect()) == sorted(
        features.base_features(spark, folder).collect())
    rows = load.series_in_range(spark, folder, "2018-02-10", "2018-02-20", clean_path=path)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(quarter_no" in plan  # folders of other months are skipped
    assert training.split_rows(spark, folder, clean_path=path).count() == training.split_rows(spark, folder).count()
