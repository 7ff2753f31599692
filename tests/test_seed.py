"""The small demonstration data set: exact flat rows, and every check passes on them."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from support import rows

from ledgerline.operators.lineage import frame_checks
from ledgerline.plans import queries as q
from ledgerline.sources.csv_files import read_text_csv
from ledgerline.spec import ASSOCIADO, CARTAO, CONTA, FLAT_COLUMNS, MOVIMENTO

T = dt.datetime.fromisoformat

# Made up for this test. Card 72 is held by Marta but draws on Otto's account; card 73 is never used.
SEED = {
    ASSOCIADO: [(7, "Marta", "Okafor Lima", 63, None), (8, "Otto", "Brandt", 19, "otto@example.net"), (9, "Yara", "Nunes", None, None)],
    CONTA: [(51, "POUPANCA", T("2019-11-30 23:59:59"), 8), (52, "CORRENTE", T("2021-07-04 06:15:00"), 9)],
    CARTAO: [
        (71, 4000111122223333, "OTTO BRANDT", T("2020-02-29 12:00:00"), 51, 8),
        (72, 4000111122224444, None, T("2022-08-01 07:45:10"), 51, 7),
        (73, 4000111122225555, "YARA NUNES", T("2023-05-17 18:30:00"), 52, 9),
    ],
    MOVIMENTO: [
        (301, Decimal("-7.40"), "Estorno, loja 12", T("2024-06-09 08:00:01"), 72),
        (302, Decimal("1999.00"), "PASSAGEM AEREA", T("2024-12-31 23:10:00"), 71),
        (303, Decimal("0.05"), "TARIFA", T("2025-03-03 03:03:03"), 72),
    ],
}

EXPECTED = [
    ("Marta", "Okafor Lima", "63", "-7.40", "Estorno, loja 12", "2024-06-09 08:00:01", "4000111122224444", None, "2022-08-01 07:45:10", "POUPANCA", "2019-11-30 23:59:59"),
    ("Otto", "Brandt", "19", "1999.00", "PASSAGEM AEREA", "2024-12-31 23:10:00", "4000111122223333", "OTTO BRANDT", "2020-02-29 12:00:00", "POUPANCA", "2019-11-30 23:59:59"),
    ("Marta", "Okafor Lima", "63", "0.05", "TARIFA", "2025-03-03 03:03:03", "4000111122224444", None, "2022-08-01 07:45:10", "POUPANCA", "2019-11-30 23:59:59"),
]


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("seed"))
    for spec, values in SEED.items():
        spark.createDataFrame(values, spec.schema).write.parquet(f"{folder}/{spec.name}.parquet")
    return folder


def test_seed_flattens_to_the_expected_rows(spark, seed):
    flat = q.flatten_transactions(spark, seed)
    assert flat.columns == list(FLAT_COLUMNS)
    assert Counter(rows(flat)) == Counter(EXPECTED)


def test_every_check_passes_on_the_seed(spark, seed):
    assert all(r.passed for r in q.source_constraint_audit(spark, seed).collect())
    assert all(r.passed for r in q.flat_view_checks(spark, seed).collect())
    report = q.gated_flat_export(spark, seed)
    assert all(r.exported for r in report.collect())


def test_published_seed_file_passes_the_export_test_suite(spark, seed, tmp_path):
    target = str(tmp_path / "out" / "movimento_flat.csv")
    q.flat_export_job(spark, seed, target)
    assert os.listdir(tmp_path / "out") == ["movimento_flat.csv"]
    with open(target, encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == ",".join(FLAT_COLUMNS)
    report = frame_checks(read_text_csv(spark, target)).collect()
    assert len(report) == 10 and all(r.passed for r in report)
    assert Counter(rows(read_text_csv(spark, target))) == Counter(EXPECTED)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from ledgerline.operators.flatten import flatten
    from ledgerline.sources.tables import read_source_tables

    tables = read_source_tables(spark, sf0001)
    reshuffled = {name: df.repartition(7) for name, df in tables.items()}
    assert Counter(rows(flatten(reshuffled))) == Counter(rows(flatten(tables)))
