"""Source tables that land as text; all rows are made up for the tests."""

import pytest

from ledgerline.operators import landed
from ledgerline.spec import SOURCE_TABLES

DAY = "2024-02-29 10:00:00"
ROWS = {
    "associado": [
        (1, "007", "Ana", "Lima", "41", None),
        (2, "7", "Bia", "Reis", "30", None),  # the same id as row 1
        (3, "8", "", "Sá", None, ""),
        (4, "9", "Caio", None, "1e3", None),
    ],
    "conta": [(1, "70", "CORRENTE", DAY, "7"), (2, "71", "CORRENTE", DAY, "9")],
    "cartao": [(1, "700", "9999999999999999", None, DAY, "70", "08"), (2, "701", "1", None, DAY, "71", "7")],
    "movimento": [
        (1, "1", "-0.00", "ok", "2024-05-06 07:08:09.120", "700"),
        (2, "2147483648", "123456789", None, "2023-02-29 10:00:00", " 700"),
        (3, "2", "12.5", None, "0000-01-01 00:00:00", "701"),
        (4, None, None, "x" * 201, None, None),
        (5, "3", "1.\n", None, DAY + "\n", "١"),
    ],
}
REFUSED = {
    ("associado", 2): ["primary_key id"],
    ("associado", 4): ["not_null sobrenome", "type idade"],
    ("conta", 2): ["foreign_key id_associado"],
    ("cartao", 2): ["foreign_key id_conta"],
    ("movimento", 2): ["type data_movimento", "type id", "type id_cartao", "type vlr_transacao"],
    ("movimento", 3): ["foreign_key id_cartao", "type data_movimento"],
    ("movimento", 4): ["not_null data_movimento", "not_null id", "not_null id_cartao", "not_null vlr_transacao", "type des_transacao"],
    ("movimento", 5): ["type data_movimento", "type id_cartao", "type vlr_transacao"],
}


def _tables(spark, rows):
    return {t.name: spark.createDataFrame(rows.get(t.name, []), "row_no long, " + ", ".join(f"{c} string" for c in t.column_names)) for t in SOURCE_TABLES}


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_refused_and_accepted_rows(spark, hot_rows):
    accepted, refused = landed.judge(_tables(spark, ROWS), hot_rows)
    assert {(r.table_name, r.row_no): r.reasons for r in refused.collect()} == REFUSED
    kept = accepted["movimento"].collect()
    assert [(r.row_no, r.id, str(r.vlr_transacao), r.data_movimento.microsecond, r.id_cartao) for r in kept] == [(1, 1, "0.00", 120000, 700)]


def test_type_report(spark):
    report = {r.subject: r.violations for r in landed.type_report(_tables(spark, ROWS)).collect()}
    assert len(report) == 20
    assert {k: v for k, v in report.items() if v} == {
        "associado.idade": 1,
        "movimento.id": 1,
        "movimento.vlr_transacao": 2,
        "movimento.des_transacao": 1,
        "movimento.data_movimento": 3,
        "movimento.id_cartao": 2,
    }


def test_empty_tables(spark):
    tables = _tables(spark, {})
    assert landed.judge(tables)[1].isEmpty()
    assert all(r.passed for r in landed.type_report(tables).collect())
