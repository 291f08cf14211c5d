"""Composite plans built from the operators: snapshots, series and reports."""

from histsnap.plans.base import check_histories
from histsnap.plans.snapshot import lookups, snapshot, snapshot_series

__all__ = ["check_histories", "lookups", "snapshot"]
