"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from loadcast.functions.parse import wall_clock, load_value, strip_text
from loadcast.functions.calendar import calendar_columns, hour_bounds, day_bounds
from loadcast.functions.weather import extreme_heat, extreme_cold, nan_to_null
from loadcast.functions.geo import haversine_km, unit_vector
from loadcast.functions.metrics import error_sums, metrics_from_sums

__all__ = [
    "wall_clock", "load_value", "strip_text", "calendar_columns", "hour_bounds", "day_bounds",
    "extreme_heat", "extreme_cold", "nan_to_null", "haversine_km", "unit_vector",
    "error_sums", "metrics_from_sums",
]
