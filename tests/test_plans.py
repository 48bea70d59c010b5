"""Physical-plan checks: built-in expressions only, and per-series work stays partitioned."""

import contextlib
import io
import os
import re

from loadcast.operators.cleaning import implausible_loads
from loadcast.plans import features, reports, training, weather


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_combines_before_shuffle_and_windows_by_series(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = explain_formatted(features.base_features(spark, d))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "SinglePartition" not in text
    nodes = dict(re.findall(r"^\((\d+)\) (\w+)", text, re.M))
    partial = [int(n) for n, body in re.findall(r"^\((\d+)\) HashAggregate\n(.*?)\n\n", text, re.M | re.S)
               if "partial_min" in body]
    exchanges = sorted(int(n) for n, kind in nodes.items() if kind == "Exchange")
    # The partial minimum runs before the first shuffle; the second shuffle is by series only.
    assert partial and exchanges and partial[0] < exchanges[0]
    assert len(exchanges) == 2
    last = re.search(r"^\(%d\) Exchange\n(.*?)\n\n" % exchanges[-1], text, re.M | re.S).group(1)
    assert re.search(r"hashpartitioning\(series_id#\d+L?, \d+\)", last)


def test_implausible_loads_sort_for_one_window_at_a_time(spark):
    clean = spark.range(10).selectExpr("id % 2 as series_id", "timestamp_ntz '2018-01-01 00:00:00' + make_dt_interval(id) as ts",
                                       "1.0D + id as y")
    text = explain_formatted(implausible_loads(clean))
    # Both windows sort in tasks of their own, and no task needs all rows of a series.
    dealt = re.findall(r"hashpartitioning\((.*), \d+\)", text)
    assert len(dealt) == 2 and [len(keys.split(", ")) for keys in dealt] == [2, 3]


def explain_formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_only_needed_columns_reach_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = explain_formatted(features.base_features(spark, d))
    assert "ReadSchema: struct<series_id:bigint,datetime:string,load_mw:string>" in text
    assert "received_at" not in text and "source_file" not in text


def test_report_filters_reach_the_scan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = reports.forecasts(spark, d).where("run_id = 'x'")
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,x)]" in explain_formatted(df)


def test_supervised_and_reports_have_no_python_or_global_row_shuffle(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (training.supervised_augmented(spark, d), weather.weather_join(spark, d),
               reports.regression_metrics(spark, d), reports.latest_week_traces(spark, d)):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_top_rows_use_window_group_limit(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    assert "WindowGroupLimit" in plan_text(reports.latest_rows(spark, d))


def test_blocked_features_match_on_real_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    plain = features.base_features(spark, d)
    blocked = features.base_features(spark, d, block_rows=500)
    assert sorted(blocked.collect()) == sorted(plain.collect())
    text = explain_formatted(blocked)
    assert "SinglePartition" not in text


def test_one_report_per_hour_removes_repeated_hours(spark, data_root):
    from pyspark.sql import functions as F
    from loadcast.operators import supervised as S
    from loadcast.schema import AUGMENTED_FEATURES
    d = os.path.join(data_root, "odd")
    rows = S.supervised_table(training.enriched_rows(spark, d, one_report_per_hour=True), AUGMENTED_FEATURES)
    assert rows.groupBy("series_id", "ts").count().where(F.col("count") > 1).count() == 0
    assert rows.count() == training.supervised_no_weather(spark, d).count()


def test_date_range_reaches_both_scans_as_text_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    text = explain_formatted(training.supervised_augmented(spark, d, "2018-02-01", "2018-02-28"))
    pushed = re.findall(r"PushedFilters: \[(.*)\]", text)
    assert any("GreaterThanOrEqual(datetime,2018-02-01)" in p and "LessThan(datetime,2018-03-01)" in p
               for p in pushed)
    assert any("GreaterThanOrEqual(time,2018-02-01)" in p and "LessThan(time,2018-03-01)" in p
               for p in pushed)


def test_blocked_training_rows_match_on_real_tables(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plain = training.split_rows(spark, d)
    blocked = training.split_rows(spark, d, block_rows=500)
    assert sorted(blocked.select(*plain.columns).collect()) == sorted(plain.collect())
    text = explain_formatted(blocked)
    # A window partitioned by series alone may only run over per-day counts (one row per day).
    windows = re.findall(r"(\w+\([^()]*\)) windowspecdefinition\(([^)]*?)(?:, specifiedwindowframe|\) AS)",
                         text)
    assert windows and all("_block" in spec or "_day" in spec or "(_d#" in fn for fn, spec in windows)
    # The split's three reads of the training rows come from one stored copy, not from the tables.
    assert len(set(re.findall(r"Scan ExistingRDD\n.*?Output \[\d+\]: \[(\w+)", text, re.S))) == 1
    assert "Scan parquet" not in text


def test_blocked_comparison_fits_the_same_forests(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plain = training.compare_feature_sets(spark, d, write=False).metrics
    blocked = training.compare_feature_sets(spark, d, write=False, block_rows=500).metrics
    assert sorted(blocked.collect()) == sorted(plain.collect())
