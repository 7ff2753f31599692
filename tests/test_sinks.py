"""CSV and Parquet exports: round trips, file caps, safe publication and the gated job."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from support import rows
from ledgerline.plans import queries as q
from ledgerline.spec import ASSOCIADO, CARTAO, CONTA, MOVIMENTO


def trimmed(v):
    """What the default dialect reads back: edges up to U+0020 removed, blank as null."""
    if v is None:
        return None
    s = v
    while s and s[0] <= " ":
        s = s[1:]
    while s and s[-1] <= " ":
        s = s[:-1]
    return s or None


def default_readback(flat_rows):
    return Counter(tuple(trimmed(v) for v in r) for r in flat_rows)


@pytest.fixture(scope="module")
def flat_rows(spark, sf0001):
    return rows(q.flatten_transactions(spark, sf0001))


def test_partitioned_parquet_export_replaces_only_written_months(spark, sf0001, flat_rows, tmp_path):
    from ledgerline.sinks import parquet as parquet_sink

    folder = str(tmp_path / "pq")
    got = rows(q.partitioned_parquet_export(spark, sf0001, folder))
    expected = Counter(r + ((r[5][:7] if r[5] is not None else None),) for r in flat_rows)
    assert Counter(got) == expected
    one_month = sorted({r[-1] for r in got if r[-1] is not None})[0]
    flat = parquet_sink.with_month(q.flatten_transactions(spark, sf0001))
    parquet_sink.write_by_month(flat.where(flat.mes == one_month).limit(1), folder)
    again = Counter(rows(parquet_sink.read_by_month(spark, folder, list(flat.columns[:-1]))))
    kept = Counter({k: v for k, v in expected.items() if k[-1] != one_month})
    assert sum(v for k, v in again.items() if k[-1] == one_month) == 1
    assert Counter({k: v for k, v in again.items() if k[-1] != one_month}) == kept


def test_gated_export_refuses_repeated_ids(spark, sf0001, tmp_path):
    target = str(tmp_path / "gated" / "movimento_flat.csv")
    report = q.gated_flat_export(spark, sf0001, target)
    got = rows(report)
    assert len(got) == 20
    assert not any(r.exported for r in report.collect())
    assert not os.path.exists(target)


def _write_valid_awkward_tables(spark, folder):
    """Valid but awkward rows, made up for the test: nulls, padding, quotes, extreme values."""
    ts = dt.datetime.fromisoformat
    data = {
        ASSOCIADO: [(1, "Inês", "Prado", 34, None), (2, "Caio", "Lins", None, None), (3, "Rui", "Melo", -1, None), (4, "Lia", "Reis", 50, None)],
        CONTA: [(1, "CORRENTE", ts("2018-01-01 00:00:00"), 1), (2, "   ", ts("2018-02-01 00:00:00"), 3), (3, "POUPANCA", ts("2018-03-01 00:00:00"), 4)],
        CARTAO: [
            (1, 9999999999999999, "INES P", ts("2018-01-02 08:00:00"), 1, 1),
            (2, 42, None, ts("2018-01-03 08:00:00"), 1, 2),
            (3, 7, "RUI M", ts("2018-02-02 08:00:00"), 2, 3),
            (4, 8, "INES P", ts("2018-01-04 08:00:00"), 1, 1),
        ],
        MOVIMENTO: [
            (1, Decimal("7.50"), 'x "y", z', ts("2021-05-06 07:08:00.120000"), 1),
            (2, Decimal("-0.05"), None, ts("2021-05-06 00:00:00"), 2),
            (3, Decimal("-0.05"), None, ts("2021-05-06 00:00:00"), 2),
            (4, Decimal("99999999.99"), "  pad  ", ts("2018-11-04 00:30:00"), 3),
            (5, Decimal("0.00"), "", ts("2021-05-07 09:00:00"), 1),
        ],
    }
    for spec, values in data.items():
        spark.createDataFrame(values, spec.schema).write.parquet(f"{folder}/{spec.name}.parquet")
    return folder


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return _write_valid_awkward_tables(spark, str(tmp_path_factory.mktemp("awkward")))


def test_awkward_rows_flatten(spark, awkward):
    got = rows(q.flatten_transactions(spark, awkward))
    assert len(got) == 5
    holders = Counter(r[0] for r in got)
    assert holders == Counter({"Inês": 2, "Caio": 2, "Rui": 1})
    values = {v for r in got for v in r}
    assert {"9999999999999999", "7.50", "-0.05", "99999999.99", "0.00", "2021-05-06 07:08:00.12", "2018-11-04 00:30:00"} <= values


def test_awkward_rows_checks(spark, awkward):
    report = {(r.rule, r.subject): r.violations for r in q.flat_view_checks(spark, awkward).collect()}
    assert report[("required", "tipo_conta")] == 1
    assert report[("numeric", "idade_associado")] == 2
    assert report[("numeric", "vlr_transacao_movimento")] == 0
    assert report[("min", "idade_associado")] == 1
    assert report[("no_duplicates", "rows")] == 2
    audit = {(r.rule, r.subject): r.violations for r in q.source_constraint_audit(spark, awkward).collect()}
    assert len(audit) == 26 and set(audit.values()) == {0}


def test_gated_export_runs_on_clean_tables(spark, awkward, tmp_path):
    target = str(tmp_path / "gated_ok" / "movimento_flat.csv")
    report = q.gated_flat_export(spark, awkward, target)
    assert all(r.exported and r.passed for r in report.collect())
    assert os.listdir(tmp_path / "gated_ok") == ["movimento_flat.csv"]


def test_export_run_metrics(spark, sf0001, flat_rows, tmp_path):
    metrics = dict(rows(q.export_run_metrics(spark, sf0001, str(tmp_path / "m" / "movimento_flat.csv"))))
    assert set(metrics) == {"rows_movimento", "rows_cartao", "rows_conta", "rows_associado", "rows_written", "transactions_dropped", "transactions_multiplied", "surplus_rows"}
    assert metrics["rows_written"] == len(flat_rows)
    dropped = q.unmatched_transactions(spark, sf0001).count()
    assert metrics["transactions_dropped"] == dropped
    assert metrics["rows_movimento"] == metrics["transactions_dropped"] + (metrics["rows_written"] - metrics["surplus_rows"])


def test_read_text_csv_strips_names_and_reads_tokens_as_null(spark, tmp_path):
    # Made-up CSV text for the test: padded header names and missing-value tokens.
    path = tmp_path / "f.csv"
    path.write_text(" a ,b,c\nNA,x,\n1,  y ,NULL\n", encoding="utf-8")
    df = __import__("ledgerline.sources.csv_files", fromlist=["read_text_csv"]).read_text_csv(spark, str(path))
    assert df.columns == ["a", "b", "c"]
    assert sorted(rows(df), key=str) == sorted([(None, "x", None), ("1", "y", None)], key=str)


def test_frame_checks_on_a_wrong_header(spark):
    from ledgerline.operators.lineage import frame_checks
    from ledgerline.spec import FLAT_COLUMNS

    # Made-up rows for the test: two columns swapped, the last column missing.
    names = list(FLAT_COLUMNS[:-1])
    names[5], names[6] = names[6], names[5]
    row = tuple("x" for _ in names)
    report = {(r.rule, r.subject): r.violations for r in frame_checks(spark.createDataFrame([row, row], names)).collect()}
    assert report[("columns", "header")] == 3
    assert report[("no_duplicates", "rows")] == 2
    assert report[("numeric", "idade_associado")] == 2


def test_no_offenders_on_clean_tables(spark, awkward):
    df = q.primary_key_offenders(spark, awkward)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("table_name", "string"), ("id", "bigint"), ("copies", "bigint"), ("variants", "bigint"),
    ]
    assert df.count() == 0


def test_each_month_has_few_files(spark, sf0001, tmp_path):
    from ledgerline.sinks import parquet as parquet_sink

    flat = parquet_sink.with_month(q.flatten_transactions(spark, sf0001)).repartition(6)
    parquet_sink.write_by_month(flat, str(tmp_path / "months"))
    assert all(len(list(month.glob("*.parquet"))) == 1 for month in (tmp_path / "months").glob("mes=*"))


def test_months_are_gathered_before_rows_are_finished(spark, tmp_path):
    from ledgerline.sinks import parquet as parquet_sink

    # Made-up rows for the test.
    times = spark.createDataFrame([(dt.datetime(2024, 1 + i % 2, 3, 4, 5), i) for i in range(8)] + [(None, 8)], "data_movimento timestamp_ntz, n int").repartition(4)
    given = []
    parquet_sink.write_by_month(parquet_sink.with_month(times), str(tmp_path / "m"), lambda df: given.append(df.schema) or df.select(*(df[c].cast("string") for c in df.columns)))
    assert given[0]["data_movimento"].dataType.typeName() == "timestamp_ntz"
    found = rows(parquet_sink.read_by_month(spark, str(tmp_path / "m"), ["data_movimento", "n"]))
    assert Counter(found) == Counter([(f"2024-0{1 + i % 2}-03 04:05:00", str(i), f"2024-0{1 + i % 2}") for i in range(8)] + [(None, "8", None)])
