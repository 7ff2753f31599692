"""Value-level rules: lenient numbers, Unicode blanks, missing-value tokens, text renderings."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import as_text, is_blank, null_if_token, strip_whitespace, to_number


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_to_number_accepts(spark):
    accepted = ["29", "29.5", " 29 ", "\t29", "+3", "-1", "1e3", "1E-2", ".5", "5.", "inf", "-Infinity", "INF"]
    got = [r[0] for r in _one_col(spark, accepted).select(to_number(F.col("v"))).collect()]
    want = [29.0, 29.5, 29.0, 29.0, 3.0, -1.0, 1000.0, 0.01, 0.5, 5.0, math.inf, -math.inf, math.inf]
    assert got == want


def test_to_number_rejects(spark):
    rejected = ["NaN", "1,5", "1d", "1f", "0x10", "0x1p3", "1_000", "abc", "", "   ", "infinit", "1e", "--1", "\u0663"]
    got = [r[0] for r in _one_col(spark, [*rejected, None]).select(to_number(F.col("v"))).collect()]
    assert got == [None] * (len(rejected) + 1)


def test_is_blank(spark):
    blank = [None, "", " ", "\t", "\n", "\r\n", "\x1c", "\x1f", "\x85", "\xa0", "\u1680", "\u2003", "\u2028", "\u202f", "\u3000", " \xa0\t "]
    not_blank = ["x", " x ", "\u200b", "NA", "null", "\ufeff"]
    got = [r[0] for r in _one_col(spark, blank + not_blank).select(is_blank(F.col("v"))).collect()]
    assert got == [True] * len(blank) + [False] * len(not_blank)


def test_strip_whitespace_and_tokens(spark):
    df = _one_col(spark, [" a b ", "\xa0name\u2003", "NA", "N/A ", None])
    got = [tuple(r) for r in df.select(strip_whitespace(F.col("v")), null_if_token(F.col("v"))).collect()]
    assert got == [("a b", " a b "), ("name", "\xa0name\u2003"), ("NA", None), ("N/A", "N/A "), (None, None)]


def test_renderings(spark):
    schema = T.StructType(
        [
            T.StructField("i", T.IntegerType()),
            T.StructField("l", T.LongType()),
            T.StructField("d", T.DecimalType(10, 2)),
            T.StructField("t", T.TimestampNTZType()),
        ]
    )
    rows = [
        (-1, 9999999999999999, Decimal("7.5"), dt.datetime(2021, 5, 6, 7, 8, 0, 120000)),
        (0, 42, Decimal("-0.05"), dt.datetime(2018, 11, 4, 0, 30, 0)),
        (199, 7, Decimal("0"), dt.datetime(2024, 1, 1, 4, 49, 51, 519000)),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    out = [tuple(r) for r in df.select([as_text(F.col(f.name), f.dataType) for f in schema.fields]).collect()]
    assert out == [
        ("-1", "9999999999999999", "7.50", "2021-05-06 07:08:00.12"),
        ("0", "42", "-0.05", "2018-11-04 00:30:00"),
        ("199", "7", "0.00", "2024-01-01 04:49:51.519"),
        (None, None, None, None),
    ]


def test_timestamp_rendering_ignores_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 11, 4, 0, 30, 0),)], T.StructType([T.StructField("t", T.TimestampNTZType())]))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(as_text(F.col("t"), T.TimestampNTZType())).first()[0] == "2018-11-04 00:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
