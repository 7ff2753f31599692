"""Change feed and lineage results worked out by hand on a few made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import audits, lineage

TABLE = "id int, vlr_transacao decimal(10,2), des_transacao string, data_movimento timestamp_ntz, id_cartao int"
FEED = f"lsn long, op string, commit_ts timestamp_ntz, {TABLE}"


def at(minute):
    return dt.datetime(2026, 1, 1, 12, minute)


def image(id_, text="x", amount=Decimal("1.00")):
    return (id_, amount, text, at(0), 10)


def change(lsn, op, id_, minute=None, **values):
    return (lsn, op, at(lsn if minute is None else minute), *image(id_, **values))


def deletion(lsn, id_):
    return (lsn, "D", at(lsn), id_, None, None, None, None)


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_unmatched_transactions(spark, hot_rows):
    movimento = spark.createDataFrame([(1, 10), (2, None), (3, 77), (4, 11), (5, 12)], "id int, id_cartao int")
    cartao = spark.createDataFrame([(10, 100, 1000), (11, 999, 1000), (12, 100, 9999)], "id int, id_conta int, id_associado int")
    conta, associado = spark.createDataFrame([(100,)], "id int"), spark.createDataFrame([(1000,)], "id int")
    got = {r.id: r.reason for r in lineage.unmatched_transactions(movimento, cartao, conta, associado, hot_rows).collect()}
    assert got == {2: "null_card", 3: "unknown_card", 4: "unknown_account", 5: "unknown_holder"}


def test_quarantine_orphans_and_repeated_ids(spark):
    rows = [image(1), image(1), image(2, amount=None), image(3, text="x" * 201), (4, Decimal(1), None, None, None), (5, Decimal(1), None, at(0), 77), image(6), image(6, text="y")]
    movimento, cartao = spark.createDataFrame(rows, TABLE), spark.createDataFrame([(10, 100, 1000)], "id int, id_conta int, id_associado int")
    found = {r.id: r.reasons for r in audits.annotate_transactions(movimento, cartao).collect()}
    assert found == {1: ["duplicate_id"], 2: ["null_amount"], 3: ["long_description"], 4: ["null_card", "null_time"], 5: ["unknown_card"], 6: ["duplicate_id"]}

    conta, associado = spark.createDataFrame([(100, 1000), (101, 5)], "id int, id_associado int"), spark.createDataFrame([(1000,)], "id int")
    tables = {"movimento": movimento, "cartao": cartao, "conta": conta, "associado": associado}
    assert {tuple(r) for r in audits.orphan_key_rows(tables).collect()} == {("movimento.id_cartao", 5, 77), ("conta.id_associado", 101, 5)}
    assert {tuple(r) for r in audits.primary_key_offenders(tables).collect()} == {("movimento", 1, 2, 1), ("movimento", 6, 2, 2)}
