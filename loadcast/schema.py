"""Column names, feature sets, defaults and declared schemas shared by all modules."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Series key and time column of every load, weather and feature table.
SERIES = "series_id"
STATION = "station_id"
TS = "ts"
VALUE = "y"
LABEL = "label"

# Calendar and history features, in model-vector order.
CALENDAR_FEATURES = ["hour", "dayofweek", "month", "is_weekend"]
LAGS = (1, 24, 168)
ROLLING_WINDOWS = (24, 168)
HISTORY_FEATURES = [f"lag_{k}" for k in LAGS] + [f"roll_mean_{k}" for k in ROLLING_WINDOWS]
BASELINE_FEATURES = CALENDAR_FEATURES + HISTORY_FEATURES

# Raw weather measure name -> feature name, in feature order.
MEASURE_NAMES = {
    "temp": "temperature",
    "dwpt": "dew_point",
    "rhum": "relative_humidity",
    "prcp": "precipitation",
    "snow": "snow_depth",
    "wspd": "wind_speed",
    "pres": "pressure",
}
MEASURES = list(MEASURE_NAMES.values())
FLAGS = ["is_extreme_heat", "is_extreme_cold"]
WEATHER_FEATURES = MEASURES + FLAGS
AUGMENTED_FEATURES = BASELINE_FEATURES + WEATHER_FEATURES

FEATURE_SETS = {"baseline": BASELINE_FEATURES, "augmented": AUGMENTED_FEATURES}

# Extreme-temperature thresholds in degrees Celsius, both inclusive.
HEAT_THRESHOLD_C = 30.0
COLD_THRESHOLD_C = -5.0

# Default study period and hold-out share.
DEFAULT_START = _dt.date(2018, 1, 1)
DEFAULT_END = _dt.date(2018, 8, 3)
DEFAULT_TEST_RATIO = 0.2

# Random-forest settings; the rest stay at Spark ML's defaults.
FOREST_TREES = 50
FOREST_DEPTH = 8
FOREST_SEED = 42

EARTH_RADIUS_KM = 6371.0

# Raw load feed as delivered: everything but the keys is text.
LOAD_FEED_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("load_mw", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

WEATHER_OBS_SCHEMA = T.StructType(
    [T.StructField("station_id", T.LongType()), T.StructField("time", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in ["temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "pres", "coco"]
    ]
)

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("actual", T.DoubleType()),
        T.StructField("baseline_pred", T.DoubleType()),
        T.StructField("augmented_pred", T.DoubleType()),
    ]
)

# Text files print wall-clock times this way.
TEXT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
