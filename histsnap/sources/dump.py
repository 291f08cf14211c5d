"""Tables restored from a PostgreSQL plain-text dump, without a database server.

In such a dump a table's rows stand between ``COPY <table> (<columns>) FROM
stdin;`` and a line with ``\\.``, one row a line.  Spark reads ranges of the dump
in separate tasks, so a line alone doesn't tell its table.  Each line is
therefore stored with its place; the few lines that begin and end a block then
give the range of places that holds a table's rows.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.session import new_run_folder
from histsnap.sources.sinks import hadoop_fs

# Types whose text Spark casts to the type on the right; others stay text.
SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "bigint": "bigint",
    "real": "float",
    "double precision": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
}
# Characters that a dump writes as a backslash and a letter.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

_NAME = r'(?:"(?:[^"]|"")+"|[^\s",.()]+)'


def _plain_name(text: str) -> str:
    """A name without quotes and without the default schema."""
    parts = [p.strip('"').replace('""', '"') for p in re.findall(_NAME, text)]
    return ".".join(parts[1:] if parts[0] == "public" and len(parts) > 1 else parts)


def _lines(spark: SparkSession, dump: str) -> DataFrame:
    """Lines with their place: the range of a file, then the order within it."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(dump)
    start = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    return text.select(F.concat_ws(" ", "_metadata.file_path", start).alias("part"), F.monotonically_increasing_id().alias("n"), "value")


def _blocks(lines: DataFrame) -> list[tuple[Row, Row]]:
    """First and last line of every table's rows, in the order of the dump."""
    end = F.col("value") == "\\."
    marks = lines.where(end | F.col("value").rlike(r"^COPY .* FROM stdin;$")).withColumn("end", end)
    # A stored text can look like the start of a block; only the first after an end is one.
    marks = marks.withColumn("before", F.lag("end", 1, True).over(Window.partitionBy("part").orderBy("n"))).where("end OR before")
    found, start = [], None
    for mark in sorted(marks.collect(), key=lambda m: (m.part, m.n)):
        if start is None and not mark.end:
            start = mark
        elif start is not None and mark.end:
            found.append((start, mark))
            start = None
    if start is not None:
        raise ValueError(f"the dump ends within the rows of {start.value!r}")
    return found


def _between(start: Row, end: Row) -> Column:
    part, n = F.col("part"), F.col("n")
    after = (part > start.part) | ((part == start.part) & (n > start.n))
    return after & ((part < end.part) | ((part == end.part) & (n < end.n)))


def _definitions(lines: DataFrame, blocks: list[tuple[Row, Row]]) -> dict[str, dict[str, str]]:
    """Column types of every table and field types of every composite type."""
    rows = reduce(or_, (_between(*b) for b in blocks), F.lit(False))
    text = lines.where(~rows & F.col("value").rlike(r"^(CREATE (UNLOGGED )?(TABLE|TYPE) |\)|\s+\S)")).collect()
    found, fields = {}, None
    for line in (r.value for r in sorted(text, key=lambda r: (r.part, r.n))):
        if opened := re.match(r"CREATE (?:UNLOGGED )?(?:TABLE|TYPE) (.+?)(?: AS)? \($", line):
            fields = found.setdefault(_plain_name(opened[1]), {})
        elif line.startswith(")"):
            fields = None
        elif fields is not None and (column := re.match(rf"\s+({_NAME}) (.+?),?$", line)):
            fields[_plain_name(column[1])] = re.split(r" (?:NOT NULL|DEFAULT|COLLATE|GENERATED|CONSTRAINT)\b", column[2])[0]
    return found


def _unescaped(text: Column, escapes: dict[str, str]) -> Column:
    """Text with each backslash and letter replaced; two backslashes are one."""
    def single(piece: Column) -> Column:
        return reduce(lambda c, e: F.replace(c, F.lit("\\" + e[0]), F.lit(e[1])), escapes.items(), piece)

    whole = F.array_join(F.transform(F.split(text, r"\\\\"), single), "\\")
    return F.when(F.contains(text, F.lit("\\")), whole).otherwise(text)


def _composite_fields(text: Column) -> Column:
    """Texts of the fields of ``(a,"b c",)``; a field without any text is null.

    Cut at the quotes, every second piece was quoted.  An empty piece between
    two quoted ones is a doubled quote, which stands for one; the first and last
    piece are not empty, as they hold the brackets.  Commas in quotes
    are masked while the fields are cut apart, and a mark keeps a quoted empty
    text from being taken for null.
    """
    def masked(piece: Column, i: Column) -> Column:
        quoted = F.concat(F.lit("\\q"), F.replace(piece, F.lit(","), F.lit("\\c")))
        return F.when(i % 2 == 1, quoted).when(piece == "", '"').otherwise(piece)

    plain = F.array_join(F.transform(F.split(text, '"'), masked), "")
    fields = F.split(F.regexp_replace(plain, r"^\(|\)$", ""), ",")
    return F.transform(fields, lambda f: F.when(f != "", _unescaped(f, {"q": "", "c": ","})))


def _is_composite(kind: str, definitions: dict[str, dict[str, str]]) -> bool:
    return bool(definitions.get(_plain_name(kind)))


def _typed(text: Column, kind: str, definitions: dict[str, dict[str, str]]) -> Column:
    """The value that a text stands for.  A composite one comes as the array of
    its fields' texts."""
    number = re.fullmatch(r"numeric\((\d+),(\d+)\)", kind)
    if number and int(number[1]) <= 38:
        return text.cast(f"decimal({number[1]},{number[2]})")
    if fields := definitions.get(_plain_name(kind)):
        inner = (_composite_fields(text[i]) if _is_composite(k, definitions) else text[i] for i, k in enumerate(fields.values()))
        return F.when(text.isNotNull(), F.struct(*(_typed(t, k, definitions).alias(f) for t, (f, k) in zip(inner, fields.items()))))
    return text.cast(SPARK_TYPES.get(re.sub(r"\(\d+\)", "", kind), "string"))


def _rows(lines: DataFrame, columns: list[str], kinds: list[str], definitions: dict[str, dict[str, str]]) -> DataFrame:
    """The rows that lines of a block stand for.  Each step has columns of its
    own, so that Spark takes a text apart once and not for every part used."""
    rows = lines.select(F.split("value", "\t").alias("texts"))
    texts = [F.when(F.col("texts")[i] != "\\N", _unescaped(F.col("texts")[i], ESCAPES)) for i in range(len(columns))]
    rows = rows.select(*((_composite_fields(t) if _is_composite(k, definitions) else t).alias(f"c{i}") for i, (t, k) in enumerate(zip(texts, kinds))))
    return rows.select(*(_typed(F.col(f"c{i}"), k, definitions).alias(c) for i, (c, k) in enumerate(zip(columns, kinds))))


def restore_dump(spark: SparkSession, dump: str, target: str) -> list[str]:
    """Write every table of ``dump`` to ``<target>/<table>.parquet``; return
    their names in the order of the dump.

    ``dump`` is a file, or a folder of files that follow each other in the order
    of their paths and were cut between lines.  Columns keep their names, order,
    types, values and copies; a type that Spark lacks becomes text.  Tables of
    other schemas than ``public`` keep the schema in their name.  A dump that
    ends within a table's rows is refused before anything is restored.
    """
    staged = new_run_folder(spark, "dump-lines")
    _lines(spark, dump).write.parquet(staged)
    lines = spark.read.parquet(staged)
    blocks = _blocks(lines)
    definitions = _definitions(lines, blocks)
    names = []
    for start, end in blocks:
        table, columns = re.match(rf"COPY ({_NAME}(?:\.{_NAME})?) \((.*)\) FROM stdin;$", start.value).groups()
        name, columns = _plain_name(table), [_plain_name(c) for c in re.findall(_NAME, columns)]
        kinds = [definitions[name][c] for c in columns]
        _rows(lines.where(_between(start, end)), columns, kinds, definitions).write.parquet(f"{target}/{name}.parquet")
        names.append(name)
    fs, path = hadoop_fs(spark, staged)
    fs.delete(path, True)
    return names
