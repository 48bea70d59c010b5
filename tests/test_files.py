import os
import random

import pytest
from pyspark.sql import functions as F

from loadcast.plans import weather
from loadcast.plans.files import compare_files, read_weather_files
from tests.helpers import hourly


def write(path, header, rows):
    with open(path, "w") as f:
        f.write("\n".join([header, *(",".join(map(str, r)) for r in rows)]) + "\n")
    return path


def test_comparison_on_own_files(spark, scratch):
    # Made-up load that follows the random temperature of the hour before, which no load history tells.
    draw = random.Random(3)
    temperature = [draw.randrange(31) for _ in range(700)]
    load = [(hourly(i), 100 + 10 * temperature[i - 1]) for i in range(700)]
    load += [load[5], ("never", 3), (hourly(9), "broken")]
    load_path = write(os.path.join(scratch, "load.csv"), "Datetime,ANY_NAME", load)
    weather_path = write(os.path.join(scratch, "weather.csv"), "Datetime,temperature",
                         [(hourly(i), temperature[i]) for i in range(600)])
    found = {r["model"]: r for r in compare_files(spark, load_path, weather_path, f"{scratch}/out").collect()}
    row = found["augmented"]
    assert row["n_train"] + row["n_test"] == 700 - 169
    assert row["n_weather"] == 600 - 168
    assert spark.read.option("header", "true").csv(f"{scratch}/out/predictions").count() == row["n_test"]
    assert spark.read.json(f"{scratch}/out/report").first()["augmented"]["MAE"] == pytest.approx(row["mae"])
    full = write(os.path.join(scratch, "full.csv"), "Datetime,temperature",
                 [(hourly(i), t) for i, t in enumerate(temperature)])
    gain = {r["model"]: r["mae"] for r in compare_files(spark, load_path, full).collect()}
    assert gain["augmented"] < gain["baseline"] / 2
    plain = compare_files(spark, load_path).first()
    assert plain["n_weather"] == 0 and plain["n_test"] == row["n_test"]


@pytest.mark.parametrize("header", ["Datetime,A_MW,B_MW", "When,A_MW,B_MW", "Datetime"])
def test_load_file_needs_time_and_one_load_column(spark, scratch, header):
    path = write(os.path.join(scratch, "load.csv"), header, [[hourly(0)] + [1] * header.count(",")])
    with pytest.raises(ValueError):
        compare_files(spark, path)


def test_weather_files_with_differing_columns(spark, scratch):
    """Made-up files: another time column, other measures, another order, unrelated text."""
    files = {"a/one.csv": "station_id,time,date,temp,prcp\n7,2018-01-01 00:00:00,see log,31.5,\n7,never,x,1,2\n",
             "two.csv": "pres,date,station_id,note\n1001.5,2018-01-01T05:00:00-05:00,8,\"a,b\"\nNaN,2018-01-02 00:00:00,8,\n",
             "b/three.csv": "station_id,time,date,temp,prcp\n9,2018-01-03 00:00:00,,,0.5\n"}
    for name, text in files.items():
        path = os.path.join(scratch, "in", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(text)
    rows = {r.station_id: r for r in read_weather_files(spark, os.path.join(scratch, "in")).where("ts < '2018-01-02' or station_id = 9").collect()}
    assert [(r.temperature, r.precipitation, r.pressure, r.is_extreme_heat) for _, r in sorted(rows.items())] == [
        (31.5, None, 0.0, 1.0), (0.0, 0.0, 1001.5, 0.0), (None, 0.5, 0.0, 0.0)]
    assert str(rows[8].ts) == "2018-01-01 05:00:00"
    assert read_weather_files(spark, os.path.join(scratch, "in")).count() == 4
    os.makedirs(os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "x.csv"), "w") as file:
        file.write("station_id,temp\n7,1\n")
    with pytest.raises(ValueError, match="time"):
        read_weather_files(spark, os.path.join(scratch, "bad"))
    with open(os.path.join(scratch, "bad", "x.csv"), "w") as file:
        file.write("station_id,time\n")
    with pytest.raises(ValueError, match="no weather row"):
        read_weather_files(spark, os.path.join(scratch, "bad"))


def test_jobs_read_weather_tables_as_delivered(spark, scratch, data_root):
    """A table whose stations call their time ``date`` and have no barometer gives the same weather without pressure."""
    folder = os.path.join(data_root, "sf0.001")
    for name in ("load_readings", "load_series", "weather_stations"):
        os.symlink(os.path.join(folder, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    obs = spark.read.parquet(os.path.join(folder, "weather_obs.parquet"))
    obs.withColumnRenamed("time", "date").drop("pres").write.parquet(os.path.join(scratch, "weather_obs.parquet"))
    found = weather.weather_join(spark, scratch)
    assert found.agg(F.max("pressure")).first()[0] == 0.0 and found.agg(F.max("temperature")).first()[0] > 0
    assert sorted(found.drop("pressure").collect(), key=str) == sorted(weather.weather_join(spark, folder).drop("pressure").collect(), key=str)
