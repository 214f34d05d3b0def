"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so the expressions stay inside whole-stage code generation.
"""

from fleetlake.functions.clock import (
    average_speed,
    calendar_parts,
    clock_hour,
    clock_strings,
    clock_time,
    crash_hour,
    day_of_week,
    is_weekend,
    time_of_day,
    trip_duration,
)
from fleetlake.functions.labels import airport_label

__all__ = [
    "airport_label",
    "average_speed",
    "calendar_parts",
    "clock_hour",
    "clock_strings",
    "clock_time",
    "crash_hour",
    "day_of_week",
    "is_weekend",
    "time_of_day",
    "trip_duration",
]
