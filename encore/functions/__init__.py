"""Column expressions shared by the loaders, transforms and queries.

All of them are built from pyspark.sql.functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from encore.functions.numeric import (
    decimal_fits, half_away_decimal, int_text, int_text_ok, parse_decimal_text,
    parse_integral_text,
)
from encore.functions.temporal import calendar_parts, epoch_millis_to_timestamp, utc_date, weekday_flag
from encore.functions.text import byte_length, utf8_prefix

__all__ = [
    "byte_length", "calendar_parts", "decimal_fits", "epoch_millis_to_timestamp",
    "half_away_decimal", "int_text", "int_text_ok", "parse_decimal_text",
    "parse_integral_text", "utc_date", "utf8_prefix", "weekday_flag",
]
