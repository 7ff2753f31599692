"""What the exports of landed tables and of incremental loads leave on disk, read without the library."""

import csv
from collections import Counter
from pathlib import Path

from support import rows

from ledgerline.plans import queries as q
from ledgerline.spec import FLAT_COLUMNS


def published(*files):
    """The records of CSV files whose headers name the flat columns."""
    found = Counter()
    for path in files:
        with open(path, newline="", encoding="utf-8") as lines:
            header, *records = csv.reader(lines, escapechar="\\", doublequote=False)
        assert header == list(FLAT_COLUMNS)
        found.update(map(tuple, records))
    return found


#: The default CSV dialect trims these from both ends, but no wider kinds of space.
PADDING = "".join(map(chr, range(33)))


def as_written(flat):
    """Flat rows as a CSV file shows them: without padding, and null as nothing."""
    return Counter(tuple((v or "").strip(PADDING) for v in r) for r in flat)


def test_landed_export_and_quarantine(spark, sf0001, tmp_path):
    for _ in range(2):  # a second run replaces what the first one left
        exported = rows(q.landed_flat_export(spark, sf0001, str(tmp_path / "out")).select(*FLAT_COLUMNS))
    assert exported and published(tmp_path / "out" / "movimento_flat.csv") == as_written(exported)
    refused = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    as_key = lambda df: Counter((r.table_name, r.row_no, tuple(r.reasons)) for r in df.collect())
    judged = Counter((r[0], r[1]) for r in rows(q.quarantine_landed_rows(spark, sf0001)))
    assert judged and Counter(k[:2] for k in as_key(refused).elements()) == judged
