"""Forecasts over several hours, their ranges, sums by area, and whether a gain is more than chance."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from loadcast.operators import evaluation as EV
from loadcast.operators.cleaning import coerce_load, drop_invalid_readings, merge_cut
from loadcast.plans import features

DAY = dt.datetime(2018, 5, 4)


class Rule:
    """A made-up model: a fixed sum of some features."""

    def __init__(self, name, factor):
        self.name, self.factor = name, factor

    def transform(self, rows):
        return rows.withColumn(f"{self.name}_pred", F.col("lag_1") * self.factor + F.col("lag_24") * 0.2 + F.col("hour") + F.col(
            "roll_mean_24") * 0.1 + F.col("roll_mean_168") * 0.1 + F.col("lag_168") * 0.05 + F.col("temperature"))


def errors(spark, runs):
    """Made-up forecasts: for each run a list of days, each a list of how much weather changes the error."""
    rows = [(run, 1, DAY + dt.timedelta(days=d, hours=h), 0.0, 10.0, 10.0 + change)
            for run, days in runs.items() for d, changes in enumerate(days) for h, change in enumerate(changes)]
    return spark.createDataFrame(rows, "run_id string, series_id bigint, ts timestamp_ntz, actual double, "
                                       "baseline_pred double, augmented_pred double")


def test_interval_equals_listing_all_draws(spark):
    days = [[1.0, 2.0], [-3.0], [0.5, 0.5, 4.0], [-1.0, 0.0]]
    row = EV.gain_intervals(errors(spark, {"r": days})).first()
    found = []
    for drawn in itertools.product(days, repeat=4):
        changes = [c for day in drawn for c in day]
        found.append(sum(changes) / len(changes))
    assert row.n_days == 4 and row.mae_change == pytest.approx(4 / 8)
    for below in (sum(v < row.low - 1e-9 for v in found), sum(v > row.high + 1e-9 for v in found)):
        assert below / len(found) <= 0.04
    for upto in (sum(v <= row.low + 1e-9 for v in found), sum(v >= row.high - 1e-9 for v in found)):
        assert upto / len(found) >= 0.01


def test_planted_gain_is_told_from_chance(spark):
    draw = random.Random(8)
    runs = {"gain": [[draw.gauss(-1, 1) for _ in range(24)] for _ in range(40)],
            "none": [[draw.gauss(0, 1) + shift for _ in range(24)] for shift in (draw.gauss(0, 1) for _ in range(40))],
            "one day": [[2.0, 4.0]]}
    table = errors(spark, runs)
    found = {r.run_id: r for r in EV.gain_intervals(table).collect()}
    assert found["gain"].high < 0 and found["none"].low < 0 < found["none"].high
    assert found["one day"].low == found["one day"].high == found["one day"].mae_change == 3.0
    again = EV.gain_intervals(table.repartition(7, "ts").orderBy(F.desc("ts")))
    assert {r.run_id: r for r in again.collect()} == found
