"""Run a configured snapshot from the command line.

    python -m histsnap --source parquet:/data/registry \\
        --tables "stud_fam, stud_rost" --cutoff 2020-06-30 \\
        --target /data/snapshots/2020-06-30

or, on a cluster, ``spark-submit <cluster options> histsnap/__main__.py``
with the same arguments (the package on the executors' path).

Reads the listed history tables, binds key, date and value by position,
builds the point-in-time snapshot and writes it to the target, replacing
earlier output.  A missing table is skipped with a warning or, with
``--on-missing error``, stops the run before anything is written.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from histsnap.jobs.config import SnapshotConfig, run_snapshot
from histsnap.sources.catalog import Source


def parse_source(text: str) -> Source:
    """``parquet:<folder>``, ``path:<format>:<folder>``, ``table`` or ``jdbc:<url>``."""
    kind, _, rest = text.partition(":")
    if kind == "parquet" and rest:
        return Source("parquet", rest)
    if kind == "path":
        fmt, _, folder = rest.partition(":")
        if fmt and folder:
            return Source("path", folder, format=fmt)
    if kind == "table" and not rest:
        return Source("table")
    if kind == "jdbc" and rest:
        return Source("jdbc", "jdbc:" + rest)
    raise argparse.ArgumentTypeError(f"cannot read source {text!r}")


def parse_positions(text: str) -> tuple[int, int, int]:
    parts = [p.strip() for p in text.split(",")]
    if len(parts) != 3:
        raise argparse.ArgumentTypeError("positions are key,date,value, for example 0,1,2")
    try:
        key, time, value = (int(p) for p in parts)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(f"positions must be integers: {text!r}") from exc
    return key, time, value


def read_options(path: str) -> tuple[tuple[str, str], ...]:
    """Options of a source from a file of ``name=value`` lines; empty lines and
    lines that start with # are skipped.  In a file, a password does not show in
    the list of processes."""
    with open(path, encoding="utf-8") as f:
        lines = [line.strip() for line in f]
    pairs = [line.partition("=") for line in lines if line and not line.startswith("#")]
    if any(not sep for _, sep, _ in pairs):
        raise argparse.ArgumentTypeError(f"{path}: every line must be name=value")
    return tuple((name.strip(), value.strip()) for name, _, value in pairs)


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="histsnap", description="Write a point-in-time snapshot of attribute histories.")
    p.add_argument("--source", type=parse_source, required=True, help="parquet:<folder>, path:<fmt>:<folder>, table, jdbc:<url>")
    p.add_argument("--tables", required=True, help="comma-separated history tables, in output order")
    p.add_argument("--cutoff", type=dt.date.fromisoformat, required=True, help="snapshot date, YYYY-MM-DD")
    p.add_argument("--target", required=True, help="folder to write, replacing earlier output")
    p.add_argument("--source-options", type=read_options, default=(), help="file of name=value lines, such as user, password and driver")
    p.add_argument("--parts", type=int, default=1, help="tasks that read one database table, split by ranges of its key")
    p.add_argument("--positions", type=parse_positions, default=(0, 1, 2), help="key,date,value positions")
    p.add_argument("--on-missing", choices=("skip", "error"), default="skip")
    p.add_argument("--match", choices=("backward", "mirror"), default="backward")
    p.add_argument("--keep-key", action="store_true", help="put the key first")
    p.add_argument("--format", default="parquet", help="output format")
    return p


def main(argv: list[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("histsnap-snapshot").getOrCreate()
    key, time, value = args.positions
    config = SnapshotConfig(
        sources=args.tables,
        cutoff=args.cutoff,
        key=key,
        time=time,
        value=value,
        on_missing=args.on_missing,
        match=args.match,
        keep_key=args.keep_key,
        target_format=args.format,
    )
    source = dataclasses.replace(args.source, options=args.source_options, parts=args.parts, split_by=key)
    run_snapshot(spark, source, config, args.target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
