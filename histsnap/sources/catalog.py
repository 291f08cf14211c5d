"""Reading histories by name from a folder of Parquet tables, the catalog or a
JDBC database, with a choice of skipping or failing on missing tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.history import History, bind_roles

log = logging.getLogger(__name__)

ON_MISSING = ("error", "skip")
_NOT_FOUND = ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND")
# SQLSTATE a PostgreSQL server reports for an undefined table.
_UNDEFINED_TABLE_SQLSTATE = "42P01"


class TableNotFound(LookupError):
    """A named source table does not exist."""


def parse_source_list(text: str | Sequence[str]) -> list[str]:
    """Split a comma-separated list of table names, trim them and drop empty ones."""
    parts = text.split(",") if isinstance(text, str) else list(text)
    return [p.strip() for p in parts if p and p.strip()]


@dataclass(frozen=True)
class Source:
    """Where named tables live.

    ``kind`` is ``parquet`` (``<location>/<name>.parquet``), ``path`` (any
    file format Spark reads, ``<location>/<name>``), ``table`` (the session
    catalog) or ``jdbc`` (``location`` is the JDBC URL and ``options`` the
    connection properties, such as user, password and driver).  With ``parts``
    a database table is read by that many tasks, split by ranges of its own
    column at position ``split_by``, which holds numbers, dates or timestamps.
    """

    kind: str
    location: str = ""
    format: str = "parquet"
    options: tuple[tuple[str, str], ...] = ()
    parts: int = 1
    split_by: int = 0

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        if self.kind == "parquet":
            return spark.read.parquet(f"{self.location.rstrip('/')}/{name}.parquet")
        if self.kind == "path":
            return spark.read.format(self.format).options(**dict(self.options)).load(f"{self.location.rstrip('/')}/{name}")
        if self.kind == "table":
            return spark.read.table(name)
        if self.kind == "jdbc":
            load = lambda options: spark.read.format("jdbc").options(**options).load()
            table = load(self.jdbc_options(name))
            if self.parts < 2:
                return table
            column = table.columns[self.split_by]
            ends = load(self.jdbc_options(f'(SELECT min("{column}") AS low, max("{column}") AS high FROM {name}) ends')).first()
            return load(self.jdbc_options(name, column, ends[0], ends[1]))
        raise ValueError(f"unknown source kind {self.kind!r}")

    def jdbc_options(self, table: str, column: str | None = None, low=None, high=None) -> dict[str, str]:
        """Read options for a table or subquery; with a column and its range,
        for a read in ``parts``.  A column without values is not split."""
        options = {**dict(self.options), "url": self.location, "dbtable": table}
        if column is not None and low is not None:
            options |= {"partitionColumn": column, "lowerBound": str(low), "upperBound": str(high), "numPartitions": str(self.parts)}
        return options


def parquet_folder(path: str) -> Source:
    return Source("parquet", path)


def _is_not_found(exc: Exception) -> bool:
    if isinstance(exc, AnalysisException):
        cond = exc.getCondition() if hasattr(exc, "getCondition") else exc.getErrorClass()
        return cond in _NOT_FOUND
    # JDBC: walk the Java cause chain for the database's SQLSTATE.
    java = getattr(exc, "java_exception", None)
    while java is not None:
        state = getattr(java, "getSQLState", None)
        if state is not None:
            try:
                if state() == _UNDEFINED_TABLE_SQLSTATE:
                    return True
            except Exception:
                pass
        java = java.getCause()
    return False


def read_named(spark: SparkSession, source: Source, name: str) -> DataFrame | None:
    """The table, or ``None`` when it does not exist.  Other errors propagate."""
    try:
        df = source.read(spark, name)
        df.schema  # resolve now, so a missing table is reported here
        return df
    except Exception as exc:
        if _is_not_found(exc):
            return None
        raise


def load_tables(
    spark: SparkSession, source: Source, names: str | Iterable[str], on_missing: str = "error"
) -> list[tuple[str, DataFrame]]:
    """Read the named tables in order.

    A missing table raises ``TableNotFound`` with ``on_missing="error"``, or
    is skipped with a warning with ``"skip"``; the tables after it are still
    read.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}, got {on_missing!r}")
    out = []
    for name in parse_source_list(names) if isinstance(names, str) else [n.strip() for n in names if n.strip()]:
        df = read_named(spark, source, name)
        if df is None:
            if on_missing == "error":
                raise TableNotFound(f"table {name!r} not found in {source.kind} source {source.location!r}")
            log.warning("table %r not found in %s source %r; skipped", name, source.kind, source.location)
            continue
        out.append((name, df))
    return out


def load_histories(
    spark: SparkSession,
    source: Source,
    names: str | Iterable[str],
    key: int = 0,
    time: int = 1,
    value: int = 2,
    on_missing: str = "error",
    date_from_timestamp: bool = False,
) -> list[History]:
    """Read named tables and bind their roles by position.

    With ``date_from_timestamp`` a timestamp time column is cast to a date
    (explicitly; otherwise timestamps are refused).
    """
    out = []
    for name, df in load_tables(spark, source, names, on_missing):
        if date_from_timestamp:
            tcol = df.columns[time]
            if isinstance(df.schema[tcol].dataType, (T.TimestampType, T.TimestampNTZType)):
                df = df.withColumn(tcol, F.col(tcol).cast(T.DateType()))
        out.append(bind_roles(df, key, time, value, name=name))
    return out


def source_check(
    spark: SparkSession,
    source: Source,
    names: str | Iterable[str],
    key: int = 0,
    time: int = 1,
    value: int = 2,
) -> DataFrame:
    """One row per listed name: whether it exists, the columns the positions
    bind, whether the time role is a date, and the table's row count.

    Missing tables are warned about and get nulls.  Row counts are Spark
    aggregates over each table, unioned into one result.
    """
    schema = T.StructType(
        [
            T.StructField("seq", T.IntegerType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("found", T.BooleanType()),
            T.StructField("key_col", T.StringType()),
            T.StructField("date_col", T.StringType()),
            T.StructField("value_col", T.StringType()),
            T.StructField("date_is_date", T.BooleanType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    parts: list[DataFrame] = []
    listed = parse_source_list(names) if isinstance(names, str) else list(names)
    for seq, name in enumerate(listed, start=1):
        df = read_named(spark, source, name)
        if df is None:
            log.warning("table %r not found in %s source %r", name, source.kind, source.location)
            parts.append(spark.createDataFrame([(seq, name, False, None, None, None, None, None)], schema))
            continue
        cols = df.columns

        def at(pos: int):
            return cols[pos] if -len(cols) <= pos < len(cols) else None

        kc, tc, vc = at(key), at(time), at(value)
        is_date = isinstance(df.schema[tc].dataType, T.DateType) if tc else None
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(seq).cast("int").alias("seq"),
                F.lit(name).alias("table_name"),
                F.lit(True).alias("found"),
                F.lit(kc).cast("string").alias("key_col"),
                F.lit(tc).cast("string").alias("date_col"),
                F.lit(vc).cast("string").alias("value_col"),
                F.lit(is_date).cast("boolean").alias("date_is_date"),
                F.col("rows"),
            )
        )
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
