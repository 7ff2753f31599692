"""Per-file checks of exported CSV lines against a plain-Python reading of the same rules."""

import math
import re
from collections import Counter

import pytest
from support import DATA_ROOT
from test_export_lines import sequential_records

from ledgerline.functions.text import NULL_TOKENS
from ledgerline.plans import queries as q
from ledgerline.spec import FLAT_COLUMNS

REQUIRED = ("numero_cartao", "data_movimento", "vlr_transacao_movimento", "tipo_conta")
NUMERIC = ("idade_associado", "vlr_transacao_movimento")
NUMBER = re.compile(r"[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))[ \t]*")


def number(v):
    if v is None or not NUMBER.fullmatch(v):
        return None
    return float(v.strip(" \t"))


def blank(v):
    return v is None or v.strip() == ""


def parsed_files(lines):
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    out = {}
    for file_name, record_no, text, fields in sequential_records(by_file):
        out.setdefault(file_name, []).append((record_no, text, list(fields)))
    return {f: sorted(rs) for f, rs in out.items()}


def expected_reports(lines):
    report, cells, malformed, header_rows = [], [], [], []
    for f, recs in parsed_files(lines).items():
        raw = recs[0][2]
        names = [n.strip() for n in raw]
        header_rows += [(f, i + 1, r, n) for i, (r, n) in enumerate(zip(raw, names))]
        body = []
        for record_no, text, fields in recs[1:]:
            if len(fields) != len(names):
                malformed.append((f, record_no, len(fields), len(names), text))
                continue
            vals = [None if v in NULL_TOKENS else v for v in fields]
            body.append(vals)
            cells += [(f, record_no, n, v) for n, v in zip(names, vals)]
        width = max(len(names), len(FLAT_COLUMNS))
        padded = names + [None] * (width - len(names))
        expected = list(FLAT_COLUMNS) + [None] * (width - len(FLAT_COLUMNS))
        report.append((f, "columns", "header", sum(a != b for a, b in zip(padded, expected))))
        report.append((f, "not_empty", "rows", 0 if body else 1))

        def col(vals, c):
            return vals[names.index(c)]

        for c in REQUIRED:
            n = sum(blank(col(v, c)) for v in body) if c in names else len(body)
            report.append((f, "required", c, n))
        for c in NUMERIC:
            n = sum(number(col(v, c)) is None for v in body) if c in names else len(body)
            report.append((f, "numeric", c, n))
        ages = [number(col(v, "idade_associado")) for v in body] if "idade_associado" in names else []
        report.append((f, "min", "idade_associado", sum(a is not None and a < 0 for a in ages)))
        counts = Counter(tuple(v) for v in body)
        report.append((f, "no_duplicates", "rows", sum(n for n in counts.values() if n > 1)))
    report = [(f, r, s, v, v == 0) for f, r, s, v in report]
    return report, cells, malformed, header_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = str(DATA_ROOT / request.param)
    lines = spark.read.parquet(f"{folder}/flat_export_lines.parquet").collect()
    return folder, expected_reports(lines)


def test_quality_suite(spark, case):
    folder, (report, _, _, _) = case
    got = [tuple(r) for r in q.flat_csv_quality_suite(spark, folder).collect()]
    assert Counter(got) == Counter(report)


def test_single_checks_are_slices_of_the_suite(spark, case):
    folder, (report, _, _, _) = case
    for name, rule in [("check_columns", "columns"), ("check_not_empty", "not_empty"), ("check_required_fields", "required"),
                       ("check_numeric_fields", "numeric"), ("check_min_age", "min"), ("check_full_row_duplicates", "no_duplicates")]:
        got = [tuple(r) for r in getattr(q, name)(spark, folder).collect()]
        assert Counter(got) == Counter(r for r in report if r[1] == rule), name


def test_csv_text_scan(spark, case):
    folder, (_, cells, _, _) = case
    got = [tuple(r) for r in q.csv_text_scan(spark, folder).collect()]
    assert Counter(got) == Counter(cells)


def test_malformed_records(spark, case):
    folder, (_, _, malformed, _) = case
    got = [tuple(r) for r in q.csv_malformed_records(spark, folder).collect()]
    assert Counter(got) == Counter(malformed)


def test_strip_header_names(spark, case):
    folder, (_, _, _, header_rows) = case
    got = [tuple(r) for r in q.strip_header_names(spark, folder).collect()]
    assert Counter(got) == Counter(header_rows)


def test_lenient_number_parse(spark, case):
    folder, (_, cells, _, _) = case
    got = {(r.file_name, r.record_no, r.column_name, r.value): r.number for r in q.lenient_number_parse(spark, folder).collect()}
    want = {(f, n, c, v): number(v) for f, n, c, v in cells if c in NUMERIC}
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        assert (v is None and g is None) or (v is not None and g is not None and (g == v or (math.isinf(v) and g == v))), k


def test_conform_types_counts_bad_values(spark, case):
    folder, _ = case
    df = q.conform_types(spark, folder)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "string", "bigint", "string", "string", "int", "decimal(10,2)", "string", "timestamp_ntz",
        "bigint", "string", "timestamp_ntz", "string", "timestamp_ntz", "int",
    ]
    rows = df.collect()
    assert rows and all(r.bad >= 0 for r in rows)


def _typed(name, v):
    """Plain-Python typing of one exported value (None when it does not conform)."""
    import datetime as dt
    from decimal import Decimal

    if v is None:
        return None
    if name == "idade_associado":
        return int(v) if re.fullmatch(r"-?[0-9]+", v) and -(2**31) <= int(v) < 2**31 else None
    if name == "vlr_transacao_movimento":
        return Decimal(v).quantize(Decimal("0.01")) if re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", v) else None
    if name == "numero_cartao":
        return int(v) if re.fullmatch(r"[0-9]+", v) and int(v) < 2**63 else None
    if name in ("data_movimento", "data_criacao_cartao", "data_criacao_conta"):
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?", v)
        if not m:
            return None
        try:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return base.replace(microsecond=int((m.group(2) or "0").ljust(6, "0")))
    return v


def test_conform_types_matches_plain_typing(spark, case):
    folder, _ = case
    lines = spark.read.parquet(f"{folder}/flat_export_lines.parquet").collect()
    want = []
    for f, recs in parsed_files(lines).items():
        names = [n.strip() for n in recs[0][2]]
        if names != list(FLAT_COLUMNS):
            continue
        for record_no, _, fields in recs[1:]:
            if len(fields) != len(names):
                continue
            vals = [None if v in NULL_TOKENS else v for v in fields]
            typed = [_typed(n, v) for n, v in zip(names, vals)]
            bad = sum(v is not None and t is None for v, t in zip(vals, typed))
            want.append((f, record_no, *typed, bad))
    got = [tuple(r) for r in q.conform_types(spark, folder).collect()]
    assert Counter(got) == Counter(want)
