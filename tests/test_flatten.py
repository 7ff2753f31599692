from pathlib import Path

import pytest
from support import assert_same_multiset, rows

from ledgerline.operators import flatten as flat_ops

SQL_DIR = Path(flat_ops.__file__).parent


@pytest.mark.parametrize("hot_rows", [1, 3, None])
def test_hot_key_split_does_not_change_rows(spark, sf0001, hot_rows):
    from ledgerline.sources.tables import read_source_tables

    tables = read_source_tables(spark, sf0001)
    split = flat_ops.flatten(tables, hot_rows=hot_rows)
    plain = flat_ops.flatten(tables, hot_rows=None)
    assert_same_multiset(rows(split), rows(plain))
