import datetime as dt
import decimal
import math
import os
from collections import Counter

import pytest
from pyspark.sql import Row, SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("histsnap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(ckpt))
    yield s


def norm(v):
    """A comparable, hashable form of a result cell."""
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_bags_equal(got, want, limit=5):
    g, w = bag(got), bag(want)
    if g != w:
        missing = list((w - g).items())[:limit]
        extra = list((g - w).items())[:limit]
        raise AssertionError(
            f"bags differ: got {sum(g.values())} rows, want {sum(w.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
