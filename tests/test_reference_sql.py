"""Each deterministic job equals its SQL statement of the same rules, run in DuckDB."""

import os

import pytest

from loadcast.plans import features, load, reports, streams, training, weather
from tests.compare import assert_same_rows, run_duckdb

CASES = {
    "load_feed_scan": (load.load_feed_scan, load.LOAD_FEED_SCAN_SQL),
    "coerce_load": (load.coerced_readings, load.COERCED_READINGS_SQL),
    "drop_invalid_readings": (load.valid_readings, load.VALID_READINGS_SQL),
    "dedupe_series": (load.clean_series, load.CLEAN_SERIES_SQL),
    "date_range_filter": (load.series_in_range, load.SERIES_IN_RANGE_SQL),
    "load_rejects": (load.load_rejects, load.LOAD_REJECTS_SQL),
    "load_clean_job": (load.load_clean_job, load.CLEAN_SERIES_SQL),
    "latest_clean_week": (load.latest_clean_week, load.LATEST_CLEAN_WEEK_SQL),
    "load_merge_batch": (load.load_merge_batch, load.CLEAN_SERIES_SQL),
    "calendar_features": (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    "lag_features": (features.lag_features, features.LAG_FEATURES_SQL),
    "rolling_means": (features.rolling_means, features.ROLLING_MEANS_SQL),
    "next_step_label": (features.next_step_label, features.NEXT_STEP_LABEL_SQL),
    "base_features": (features.base_features, features.BASE_FEATURES_SQL),
    "feature_refresh": (features.feature_refresh, features.FEATURE_REFRESH_SQL),
    "series_gaps": (features.series_gaps, features.SERIES_GAPS_SQL),
    "parse_wall_clock": (weather.parse_wall_clock, weather.PARSE_WALL_CLOCK_SQL),
    "weather_normalize": (weather.weather_normalize, weather.WEATHER_NORMALIZE_SQL),
    "weather_flags": (weather.weather_flags, weather.WEATHER_FLAGS_SQL),
    "station_weather_features": (weather.station_weather_features, weather.STATION_WEATHER_FEATURES_SQL),
    "weather_conform": (weather.weather_conform, weather.WEATHER_CONFORM_SQL),
    "weather_features_roundtrip": (weather.weather_features_roundtrip, weather.WEATHER_FEATURES_ROUNDTRIP_SQL),
    "weather_duplicate_hours": (weather.weather_duplicate_hours, weather.WEATHER_DUPLICATE_HOURS_SQL),
    "weather_dedupe": (weather.weather_dedupe, weather.WEATHER_DEDUPE_SQL),
    "nearest_station": (weather.nearest_station, weather.NEAREST_STATION_SQL),
    "weather_for_location": (weather.weather_for_location, weather.WEATHER_FOR_LOCATION_SQL),
    "weather_feature_job": (weather.weather_feature_job, weather.WEATHER_FEATURE_JOB_SQL),
    "weather_join": (weather.weather_join, weather.WEATHER_JOIN_SQL),
    "weather_absent": (weather.weather_absent, weather.WEATHER_ABSENT_SQL),
    "supervised_augmented": (training.supervised_augmented, training.SUPERVISED_AUGMENTED_SQL),
    "supervised_baseline": (training.supervised_baseline, training.SUPERVISED_BASELINE_SQL),
    "supervised_no_weather": (training.supervised_no_weather, training.SUPERVISED_NO_WEATHER_SQL),
    "chronological_split": (training.chronological_split, training.CHRONOLOGICAL_SPLIT_SQL),
    "global_cutoff_split": (training.global_cutoff_split, training.GLOBAL_CUTOFF_SPLIT_SQL),
    "feature_vectors": (training.feature_vectors, training.FEATURE_VECTORS_SQL),
    "regression_metrics": (reports.regression_metrics, reports.REGRESSION_METRICS_SQL),
    "pooled_metrics": (reports.pooled_metrics, reports.POOLED_METRICS_SQL),
    "metrics_by_area": (reports.metrics_by_area, reports.METRICS_BY_AREA_SQL),
    "weather_gain": (reports.weather_gain, reports.WEATHER_GAIN_SQL),
    "align_predictions": (reports.align_predictions, reports.ALIGN_PREDICTIONS_SQL),
    "absolute_errors": (reports.absolute_errors, reports.ABSOLUTE_ERRORS_SQL),
    "latest_rows": (reports.latest_rows, reports.LATEST_ROWS_SQL),
    "latest_week_traces": (reports.latest_week_traces, reports.LATEST_WEEK_TRACES_SQL),
    "error_traces": (reports.error_traces, reports.ERROR_TRACES_SQL),
    "sorted_forecasts": (reports.sorted_forecasts, reports.SORTED_FORECASTS_SQL),
    "predictions_roundtrip": (reports.predictions_roundtrip, reports.PREDICTIONS_ROUNDTRIP_SQL),
    "prediction_report_job": (reports.prediction_report_job, reports.PREDICTION_REPORT_JOB_SQL),
    "implausible_loads": (load.implausible_loads, load.IMPLAUSIBLE_LOADS_SQL),
    "peak_hour_shares": (load.peak_hour_shares, load.PEAK_HOUR_SHARES_SQL),
    "load_by_temperature": (weather.load_by_temperature, weather.LOAD_BY_TEMPERATURE_SQL),
    "dashboard_errors": (reports.dashboard_errors, reports.DASHBOARD_ERRORS_SQL),
    "area_load_totals": (load.area_load_totals, load.AREA_LOAD_TOTALS_SQL),
    "hourly_gap_fill": (features.hourly_gap_fill, features.HOURLY_GAP_FILL_SQL),
    "weather_join_one_location": (weather.weather_join_one_location, weather.WEATHER_JOIN_ONE_LOCATION_SQL),
    "weather_join_last_report": (weather.weather_join_last_report, weather.WEATHER_JOIN_LAST_REPORT_SQL),
    "errors_by_weather": (reports.errors_by_weather, reports.ERRORS_BY_WEATHER_SQL),
    "naive_benchmark": (training.naive_benchmark, training.NAIVE_BENCHMARK_SQL),
    "load_clean_stream": (streams.load_clean_stream, load.CLEAN_SERIES_SQL),
    "base_features_stream": (streams.base_features_stream, features.BASE_FEATURES_SQL),
    "weather_feature_stream": (streams.weather_feature_stream, weather.STATION_WEATHER_FEATURES_SQL),
    "forecast_metrics_stream": (streams.forecast_metrics_stream, reports.POOLED_METRICS_SQL),
}

SCALES = [s for s in ("sf0.01", "odd")]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    actual = fn(spark, data_dir).toPandas()
    expected = run_duckdb(sql, data_dir)
    assert_same_rows(actual, expected)
