"""Where jobs keep what they write: a folder under the cluster's shared
checkpoint directory.

Jobs that publish, backfill, merge or stream need a folder every executor can
reach.  It is taken from the session's ``spark.checkpoint.dir``.  Only a local
session (tests, a laptop) without one gets a fresh temporary folder, set as
its checkpoint directory; a cluster session without one is refused, since a
machine-local folder would be wrong there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_CONF = "spark.histsnap.workDir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output."""
    sc = spark.sparkContext
    d = spark.conf.get(WORK_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="histsnap-")
        sc.setCheckpointDir(d)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder path no earlier run used, under the shared folder."""
    return f"{shared_dir(spark)}/histsnap/{purpose}-{uuid.uuid4().hex[:12]}"


# Session settings the plans are designed for: adaptive execution coalesces
# small shuffle partitions, splits skewed join partitions and sizes the
# rebalanced writes; dates are compared in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def with_recommended_conf(
    builder: SparkSession.Builder, shuffle_partitions: int | None = None, advisory_partition_size: str | None = None
) -> SparkSession.Builder:
    """Apply ``RECOMMENDED_CONF`` to a session builder, optionally with the
    shuffle partition count and another advisory partition size (smaller
    sizes keep more parallelism on small data)."""
    conf = dict(RECOMMENDED_CONF)
    if advisory_partition_size is not None:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = advisory_partition_size
    for k, v in conf.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
