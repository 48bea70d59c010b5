"""loadcast: hourly load forecasting with weather covariates on Spark.

The package cleans raw hourly load feeds, turns weather station reports into
hourly features, builds calendar, lag and rolling-mean features per series,
splits the rows chronologically, trains random-forest regressors on named
feature sets and reports their test error. Every step is a DataFrame to
DataFrame function, so it runs the same on one series or on many.

Subpackages:

* ``sources``   - declared-schema readers and text, table and JSON sinks
* ``functions`` - column expressions (parsing, calendar, flags, distance, metrics)
* ``operators`` - DataFrame to DataFrame steps
* ``plans``     - end-to-end jobs over a folder of tables
* ``streaming`` - Structured Streaming versions of the cleaning and feature jobs
"""

from loadcast.schema import (
    BASELINE_FEATURES,
    AUGMENTED_FEATURES,
    WEATHER_FEATURES,
)

__all__ = ["BASELINE_FEATURES", "AUGMENTED_FEATURES", "WEATHER_FEATURES"]
