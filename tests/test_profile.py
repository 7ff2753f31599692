"""Column profiles: exact counts, minima and maxima, distinct counts within 5%."""

import pytest
from support import DATA_ROOT, duck

from ledgerline.plans import queries as q
from ledgerline.spec import SOURCE_TABLES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile(spark, folder):
    path = str(DATA_ROOT / folder)
    got = {(r.table_name, r.column_name): r for r in q.column_profile(spark, path).collect()}
    assert len(got) == sum(len(t.columns) for t in SOURCE_TABLES)
    for spec in SOURCE_TABLES:
        for c in spec.column_names:
            (rows, nulls, ndv, lo, hi), = duck(
                path,
                f"SELECT count(*), count(*) FILTER (WHERE {c} IS NULL), count(DISTINCT {c}), "
                f"CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR) FROM {spec.name}",
            )
            r = got[(spec.name, c)]
            assert (r.rows, r.nulls, r.min_value, r.max_value) == (rows, nulls, lo, hi), (spec.name, c)
            assert abs(r.distinct_approx - ndv) <= 0.05 * ndv, (spec.name, c, r.distinct_approx, ndv)
