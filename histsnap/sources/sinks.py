"""Writing snapshots: whole replacement of a target folder or table, and
partition-wise replacement for backfills."""

from __future__ import annotations

import uuid
from typing import Iterable

from pyspark.sql import DataFrame, SparkSession

from histsnap.session import new_run_folder


def write_snapshot(
    df: DataFrame,
    target: str,
    format: str = "parquet",
    mode: str = "overwrite",
    as_table: bool = False,
    partition_by: Iterable[str] = (),
) -> None:
    """Write ``df`` to a folder (or a catalog table), replacing earlier output.

    A folder's new rows are written once, to a hidden folder beside it, which
    then takes its place by renaming.  So ``df`` may read the folder itself, and a
    failure at any step leaves the earlier output readable.  The replaced output
    stays beside the folder as ``.<name>.replaced-<id>`` until someone removes it.

    A table's rows are computed and stored before its earlier rows are dropped.
    """
    spark, parts = df.sparkSession, list(partition_by)
    if mode != "overwrite":
        writer = df.write.format(format).mode(mode).partitionBy(*parts)
        if as_table:
            writer.saveAsTable(target)
        else:
            writer.save(target)
    elif as_table:
        staged = new_run_folder(spark, "staged")
        df.write.parquet(staged)
        spark.read.schema(df.schema).parquet(staged).write.format(format).mode(mode).partitionBy(*parts).saveAsTable(target)
        fs, path = hadoop_fs(spark, staged)
        fs.delete(path, True)
    else:
        target, run = target.rstrip("/"), uuid.uuid4().hex[:12]
        name = target.rsplit("/", 1)[-1]
        beside = target.removesuffix(name) + "." + name
        df.write.format(format).partitionBy(*parts).save(f"{beside}.next-{run}")
        switch_folders(spark, f"{beside}.next-{run}", target, f"{beside}.replaced-{run}")


def switch_folders(spark: SparkSession, fresh: str, target: str, replaced: str) -> None:
    """Put ``fresh`` in the place of ``target``, which becomes ``replaced``."""
    fs, new = hadoop_fs(spark, fresh)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    current, old = path(target), path(replaced)
    had_output = fs.exists(current)
    if had_output and not fs.rename(current, old):
        raise OSError(f"cannot move {target} aside; it was left as it is")
    moved = False
    try:
        moved = fs.rename(new, current)
    finally:
        if not moved and had_output:
            fs.rename(old, current)
    if not moved:
        raise OSError(f"cannot move {fresh} to {target}; the earlier output was put back")


def replace_partitions(
    df: DataFrame, target: str, partition_by: Iterable[str], format: str = "parquet", rebalance: bool = True
) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched.

    Rows are rebalanced on the partition columns first, so adaptive execution
    packs small partitions into few files and splits large ones into tasks of
    the advisory size, instead of every task writing a file per partition.
    Without ``rebalance`` rows stay in their tasks, for data in which each task
    holds one partition already.
    """
    parts = list(partition_by)
    (
        (df.hint("rebalance", *parts) if rebalance else df)
        .write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .save(target)
    )


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, sorted; none if it is missing."""
    fs, p = hadoop_fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(p)) if fs.exists(p) else []


def partition_values(spark: SparkSession, target: str, column: str) -> list[str]:
    """Values of ``column`` for which a committed partition folder exists.

    Lists the folder's metadata only; no data file is read.
    """
    prefix = column + "="
    return [name[len(prefix) :] for name in folder_names(spark, target) if name.startswith(prefix)]


def write_text_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file, used as a commit record."""
    fs, p = hadoop_fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
