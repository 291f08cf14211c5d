"""histsnap: point-in-time snapshots of entities kept as attribute histories.

Each attribute of an entity lives in its own history table of
``(key, effective date, value)`` rows.  histsnap finds every attribute's value
as of a date, joins the attributes into wide entity rows and writes them out,
as lazy Spark DataFrame plans that Catalyst optimises and Spark runs at scale.
"""

from histsnap.history import History, bind_roles
from histsnap.operators import (
    as_of,
    as_of_series,
    asof_join,
    asof_join_many,
    join_attributes,
    join_on_key,
    latest_times,
    min_gap,
    up_to,
    validity_intervals,
    with_distance,
)
from histsnap.plans import snapshot, snapshot_series
from histsnap.plans.dimension import scd2
from histsnap.sources import Source, load_histories, parse_source_list, source_check, write_snapshot

__all__ = [
    "History",
    "Source",
    "as_of",
    "as_of_series",
    "asof_join",
    "asof_join_many",
    "bind_roles",
    "join_attributes",
    "join_on_key",
    "latest_times",
    "load_histories",
    "min_gap",
    "parse_source_list",
    "scd2",
    "snapshot",
    "source_check",
    "up_to",
    "validity_intervals",
    "with_distance",
    "write_snapshot",
]
