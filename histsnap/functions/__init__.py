"""Scalar column expressions used by the operators."""

from histsnap.functions.timecols import (
    check_time_type,
    cutoff_lit,
    day_number,
    days_between,
    mirror_time,
)
from histsnap.functions.values import distinct_values_sorted, value_as_text

__all__ = [
    "check_time_type",
    "cutoff_lit",
    "day_number",
    "days_between",
    "distinct_values_sorted",
    "mirror_time",
    "value_as_text",
]
