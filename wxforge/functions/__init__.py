"""Column expressions built from Spark built-ins; none runs Python per row."""
from wxforge.functions.places import (
    is_railway_candidate, split_location, split_remark, station_label, text_or_empty,
    widen_adcode, widen_short_adcode,
)
from wxforge.functions.text import (
    code_points, drop_last_char, short_area_name, station_query_name, strip_text, substrings,
)
from wxforge.functions.weather import (
    DEFAULT_TZ, date_cell, days_in_month, epoch_to_local, fahrenheit_to_celsius, instant_to_local,
    mph_to_kmh, offset_time_to_local, temperature_cell,
)

__all__ = [
    
     "is_railway_candidate", "split_location", "split_remark",
    "station_label", "text_or_empty", "widen_adcode", "widen_short_adcode", "code_points",
    "drop_last_char", "short_area_name", "station_query_name", "strip_text", "substrings",
    "DEFAULT_TZ", "date_cell", "days_in_month", "epoch_to_local", "fahrenheit_to_celsius",
    "instant_to_local", "mph_to_kmh", "offset_time_to_local", "temperature_cell",
]
