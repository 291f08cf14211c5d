"""Sources and sinks for histories and snapshots."""

from histsnap.sources.catalog import (
    Source,
    TableNotFound,
    load_histories,
    load_tables,
    parquet_folder,
    parse_source_list,
    source_check,
)
from histsnap.sources.sinks import replace_partitions, write_snapshot

__all__ = [
    "Source",
    "TableNotFound",
    "load_histories",
    "load_tables",
    "parquet_folder",
    "parse_source_list",
    "replace_partitions",
    "source_check",
    "write_snapshot",
]
