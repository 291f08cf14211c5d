"""Tables restored from a plain-text database dump made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from histsnap.sources.dump import _rows, restore_dump
from tests.conftest import assert_bags_equal

DEFINITIONS = r"""--
-- PostgreSQL database dump
--

SET client_encoding = 'UTF8';

CREATE TYPE public.place AS (
	city text,
	"house no" integer
);

CREATE TABLE public.people (
    name character varying(40) COLLATE "C" DEFAULT 'a, b'::text NOT NULL,
    id bigint NOT NULL,
    paid numeric(10,2),
    "Home" public.place,
    ok boolean,
    seen timestamp(6) without time zone,
    tags text[],
    CONSTRAINT people_check CHECK ((id > 0))
);

CREATE TABLE archive."Old days" (
    day date
);

"""
PEOPLE = [
    # a stored text that reads like the start of a block
    (r"COPY public.people (name) FROM stdin;", 1, None, None, True, None, None),
    (r"tab\there\nand \\N, \\\\t", 2, "10.50", r'("Ab ""c"", (d)",7)', False, "2020-01-02 03:04:05.678901", "{a,b}"),
    ("", 3, "0.00", "(,)", None, None, None),
    (r"\\", 4, None, r'("",)', None, None, None),
    (r"é\r", 4, None, r'("x\\\\\\\\y,""",3)', None, None, None),
]
EXPECTED = [
    ("COPY public.people (name) FROM stdin;", 1, None, None, True, None, None),
    ("tab\there\nand \\N, \\\\t", 2, Decimal("10.50"), ('Ab "c", (d)', 7), False, dt.datetime(2020, 1, 2, 3, 4, 5, 678901), "{a,b}"),
    ("", 3, Decimal("0.00"), (None, None), None, None, None),
    ("\\", 4, None, ("", None), None, None, None),
    ("é\r", 4, None, ('x\\\\y,"', 3), None, None, None),
]


def dump_text(copies=1):
    line = lambda r: "\t".join("\\N" if v is None else {True: "t", False: "f"}[v] if isinstance(v, bool) else str(v) for v in r)
    rows = "".join(line(r) + "\n" for r in PEOPLE * copies)
    return (
        DEFINITIONS + 'COPY public.people (name, id, paid, "Home", ok, seen, tags) FROM stdin;\n' + rows + "\\.\n\n\n"
        'COPY archive."Old days" (day) FROM stdin;\n2001-02-03\n\\N\n\\.\n\nCREATE INDEX people_id ON public.people USING btree (id);\n'
    )


def test_texts_types_and_nulls_survive(spark, tmp_path):
    (tmp_path / "all.sql").write_text(dump_text(), newline="")
    assert restore_dump(spark, str(tmp_path / "all.sql"), str(tmp_path / "out")) == ["people", "archive.Old days"]
    people = spark.read.parquet(f"{tmp_path}/out/people.parquet")
    assert [t for _, t in people.dtypes] == ["string", "bigint", "decimal(10,2)", "struct<city:string,house no:int>", "boolean", "timestamp_ntz", "string"]
    assert_bags_equal(people.collect(), EXPECTED)
    assert_bags_equal(spark.read.parquet(f"{tmp_path}/out/archive.Old days.parquet").collect(), [(dt.date(2001, 2, 3),), (None,)])


def test_ranges_and_pieces_of_a_dump(spark, tmp_path):
    """Many tasks share the dump, and blocks go on from one file to the next."""
    lines = dump_text(400).splitlines(keepends=True)
    (tmp_path / "dump").mkdir()
    for i in range(4):
        (tmp_path / "dump" / f"piece-{i}").write_text("".join(lines[i * len(lines) // 4 : (i + 1) * len(lines) // 4]), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        restore_dump(spark, str(tmp_path / "dump"), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_bags_equal(spark.read.parquet(f"{tmp_path}/out/people.parquet").collect(), EXPECTED * 400)


def test_a_dump_cut_short_is_refused(spark, tmp_path):
    (tmp_path / "short.sql").write_text(dump_text().split("\\.\n")[0])
    with pytest.raises(ValueError, match="ends within"):
        restore_dump(spark, str(tmp_path / "short.sql"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_a_dump_without_tables(spark, tmp_path):
    (tmp_path / "none.sql").write_text("SET client_encoding = 'UTF8';\n")
    assert restore_dump(spark, str(tmp_path / "none.sql"), str(tmp_path / "out")) == []


def test_a_composite_value_is_taken_apart_once(spark):
    """However many fields it has."""
    lines = spark.createDataFrame([('7\t(a,"b, ""c""",,"")',), ("8\t\\N",)], "value string")
    rows = _rows(lines, ["id", "home"], ["bigint", "place"], {"place": dict.fromkeys("abcd", "text")})
    assert [tuple(r) for r in rows.collect()] == [(7, ("a", 'b, "c"', None, "")), (8, None)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(") == 1
