import datetime as dt

BASE_TS = dt.datetime(2018, 1, 1)


def hourly(i: int) -> dt.datetime:
    return BASE_TS + dt.timedelta(hours=i)


def ramp(spark, n=200, skip=(), series_id=1):
    """A made-up series whose load equals its row number, one row per hour."""
    rows = [(series_id, hourly(i), float(i)) for i in range(n) if i not in skip]
    return spark.createDataFrame(rows, "series_id bigint, ts timestamp_ntz, y double")
