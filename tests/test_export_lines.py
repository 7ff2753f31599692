"""Parsing exported CSV lines back into records, checked against a sequential parse."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import DATA_ROOT

from ledgerline.sources import export_lines as el


def ends_inside(line, inside):
    """The quote state after a line, one character at a time."""
    at = 0
    while at < len(line):
        if inside and line.startswith('\\"', at):
            at += 1
        elif line[at] == '"' and (inside or at == 0 or line[at - 1] == ","):
            inside = not inside
        at += 1
    return inside


def split_record(text):
    """The fields of a record, one character at a time."""
    fields, at = [""], 0
    inside, fresh = False, True
    while at < len(text):
        ch = text[at]
        if inside and text.startswith('\\"', at):
            fields[-1] += '"'
            at += 1
        elif ch == '"' and (inside or fresh):
            inside = not inside
        elif ch == "," and not inside:
            fields.append("")
        else:
            fields[-1] += ch
        fresh = ch == "," and not inside
        at += 1
    return fields


def sequential_records(lines_by_file):
    """Parse each file front to back, one character at a time: the obvious, unscaled way."""
    out = []
    for file_name, lines in lines_by_file.items():
        lines = sorted(lines)
        buf_lines, first = [], None
        inside = False
        for line_no, line in lines:
            if not buf_lines:
                first = line_no
            buf_lines.append(line)
            inside = ends_inside(line, inside)
            if not inside:
                text = "\n".join(buf_lines)
                out.append((file_name, first, text, tuple(split_record(text))))
                buf_lines = []
        if buf_lines:
            text = "\n".join(buf_lines)
            out.append((file_name, first, text, tuple(split_record(text))))
    return out


RECORDS = {
    'a,"b,c",d': ["a", "b,c", "d"],
    '"say \\"hi\\"",': ['say "hi"', ""],
    'x,"l1\nl2"': ["x", "l1\nl2"],
    'a"b,c': ['a"b', "c"],
    '""': [""],
    "": [""],
    ",": ["", ""],
    '"a"b\\"c,d': ['ab\\"c', "d"],
    '"open, to the end': ["open, to the end"],
}


def test_split_record_rules(spark):
    got = spark.createDataFrame([(t,) for t in RECORDS], "text string").select("text", el.split_record(F.col("text")).alias("fields"))
    assert {r.text: r.fields for r in got.collect()} == RECORDS


def test_random_lines_match_the_sequential_parse(spark):
    rng = random.Random(7)
    texts = sorted({"".join(rng.choice('",\\a\n') for _ in range(rng.randrange(14))) for _ in range(20_000)})
    text = F.col("text")
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", el.ends_inside(text, False).alias("outside"), el.ends_inside(text, True).alias("inside"), el.split_record(text).alias("fields")
    )
    for r in got.collect():
        assert (r.outside, r.inside, r.fields) == (ends_inside(r.text, False), ends_inside(r.text, True), split_record(r.text)), r.text


def test_no_python_in_the_parse(spark):
    plan = el.records(_lines(spark, SAMPLE))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_headers_alone_equal_those_of_the_records(spark):
    # Made-up header whose quoted name holds line breaks and a quote that never closes.
    rows = [*SAMPLE, ("f4", 1, 'a ,"b'), ("f4", 2, "more"), ("f4", 3, 'end",c'), ("f4", 4, "1,2,3"), ("f5", 1, 'a,"b'), ("f5", 2, "c")]
    order = ["file_name", "header_no", "raw_names", "names"]
    want = el.headers(el.records(_lines(spark, rows))).select(order).collect()
    assert sorted(el.read_headers(_lines(spark, rows)).select(order).collect()) == sorted(want)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up export lines for the test, including quoted fields that span lines,
# escaped quotes, a quote that never closes and a file with only a header.
SAMPLE = [
    ("f1", 1, "a,b,c"),
    ("f1", 2, '1,"two\\" ,x",3'),
    ("f1", 3, '4,"multi'),
    ("f1", 4, "line, still"),
    ("f1", 5, 'inside",6'),
    ("f1", 6, "7,8"),
    ("f1", 7, "9,10,11,12"),
    ("f1", 8, '"q",,'),
    ("f2", 1, "h1,h2"),
    ("f3", 1, "x,y"),
    ("f3", 2, '1,"never closed'),
    ("f3", 3, "2,3"),
]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 16])
def test_records_match_sequential_parse_on_sample(spark, block_lines):
    got = el.records(_lines(spark, SAMPLE), block_lines)
    got_rows = Counter((r.file_name, r.record_no, r.text, tuple(r.fields)) for r in got.collect())
    by_file = {}
    for f, n, line in SAMPLE:
        by_file.setdefault(f, []).append((n, line))
    assert got_rows == Counter(sequential_records(by_file))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_sequential_parse_on_tables(spark, folder):
    lines = spark.read.parquet(str(DATA_ROOT / folder / "flat_export_lines.parquet"))
    got = el.records(lines, block_lines=97)
    got_rows = Counter((r.file_name, r.record_no, r.text, tuple(r.fields)) for r in got.collect())
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    assert got_rows == Counter(sequential_records(by_file))
