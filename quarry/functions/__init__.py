"""Column expressions used across the jobs. All are native Spark expressions."""

from quarry.functions.arrays import argmax, array_to_columns, softmax
from quarry.functions.times import TIME_TEXT_PATTERN, is_good_time_text, micros_between, packed_date, parse_date, parse_time_text, truncate_time

__all__ = [
    "TIME_TEXT_PATTERN",
    "argmax",
    "array_to_columns",
    "is_good_time_text",
    "packed_date",
    "parse_date",
    "parse_time_text",
    "softmax",
    "micros_between",
    "truncate_time",
]
