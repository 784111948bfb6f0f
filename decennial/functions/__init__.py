"""Column expressions shared by the jobs."""

from decennial.functions.fields import (
    area_code,
    cut_one_cr,
    delimited_field,
    file_key,
    fixed_field,
    latin1,
    text_or_null,
    to_double,
    to_int,
    to_long,
)
from decennial.functions.growth import growth_rate, pct_growth, projection, safe_share

__all__ = [
    "area_code", "cut_one_cr", "delimited_field", "file_key", "fixed_field", "latin1",
    "text_or_null", "to_double", "to_int", "to_long", "growth_rate", "pct_growth",
    "projection", "safe_share",
]
