"""Table operators over attribute histories."""

from histsnap.operators.asof import as_of, latest_times, min_gap, mirror_leaks, up_to, with_distance
from histsnap.operators.intervals import as_of_series, compact, expand_over_cutoffs, validity_intervals
from histsnap.operators.join import AsOfIndex, asof_join, asof_join_many, join_attributes, join_on_key

__all__ = [
    "AsOfIndex",
    "as_of",
    "as_of_series",
    "asof_join",
    "asof_join_many",
    "compact",
    "expand_over_cutoffs",
    "join_attributes",
    "join_on_key",
    "latest_times",
    "min_gap",
    "mirror_leaks",
    "up_to",
    "validity_intervals",
    "with_distance",
]
