import datetime as dt
import json
import os

from pyspark.sql import functions as F

from loadcast.functions.calendar import convert_wall_clock
from loadcast.operators import cleaning as C
from loadcast.operators import features as FE
from loadcast.plans.training import REPORT_SCHEMA, comparison_report
from loadcast.sources.text import read_load_csv, read_text_table, write_json_report, write_text_table
from loadcast.schema import FORECAST_SCHEMA


def test_single_series_csv_feed(spark, scratch):
    path = os.path.join(scratch, "load.csv")
    with open(path, "w") as f:
        # Made-up hourly load in the one-column layout: Datetime plus one value column.
        f.write("Datetime,COMED_MW\n")
        for i in range(30):
            f.write(f"{(dt.datetime(2018, 1, 1) + dt.timedelta(hours=i)):%Y-%m-%d %H:%M:%S},{1000 + i}\n")
        f.write("2018-01-01 05:00:00,n/a\n2018-01-01 05:00:00,999\nbad,5\n")
    df, target = read_load_csv(spark, path)
    assert target == "COMED_MW"
    clean = C.clean_load(df, "Datetime", target, keys=())
    assert clean.count() == 30
    assert clean.where(F.col("ts") == dt.datetime(2018, 1, 1, 5)).first()["y"] == 999.0
    feats = FE.add_base_features(clean, keys=()).orderBy("ts").collect()
    assert feats[1]["lag_1"] == 1000.0 and feats[-1]["label"] is None


def test_text_table_roundtrip_replaces_and_keeps_values(spark, scratch):
    rows = [("r", 1, dt.datetime(2018, 1, 1, 1), 0.1 + 0.2, 1e-300, None)]
    df = spark.createDataFrame(rows, FORECAST_SCHEMA)
    path = os.path.join(scratch, "preds")
    write_text_table(df, path)
    write_text_table(df, path)
    back = read_text_table(spark, path, FORECAST_SCHEMA).collect()
    assert [tuple(r) for r in back] == rows
    texts = [open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv")]
    assert texts and all(t.startswith("run_id,series_id,Datetime,") for t in texts)
    assert "2018-01-01 01:00:00" in "".join(texts)


def test_run_report_is_one_compact_json_document(spark, scratch):
    metrics = spark.createDataFrame([("baseline", 2.0, 3.0, None), ("augmented", 1.0, 1.5, 0.5)],
                                    "model string, mae double, rmse double, r2 double")
    path = os.path.join(scratch, "report")
    write_json_report(comparison_report(metrics), path)
    files = [f for f in os.listdir(path) if f.endswith(".json")]
    lines = open(os.path.join(path, files[0])).read().splitlines()
    assert len(files) == 1 and len(lines) == 1
    doc = json.loads(lines[0])
    assert doc["baseline"] == {"MAE": 2.0, "RMSE": 3.0, "R2": None}
    assert doc["date_range"] == {"start_date": "2018-01-01", "end_date": "2018-08-03"}
    assert doc["aug_features"][:9] == doc["base_features"] and len(doc["aug_features"]) == 18
    assert spark.read.schema(REPORT_SCHEMA).json(path).count() == 1


def test_zone_conversion_repeats_the_autumn_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 6),), (dt.datetime(2018, 11, 4, 7),)],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(convert_wall_clock("ts", "UTC", "America/Chicago")).collect()]
    assert got == [dt.datetime(2018, 11, 4, 1), dt.datetime(2018, 11, 4, 1)]
