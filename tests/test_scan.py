"""Running maxima in bounded blocks equal a plain sequential scan."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators.scan import in_blocks, prior_max


def sequential(rows):
    out, best = {}, None
    for k, v in sorted(rows):
        out[k] = best
        best = v if best is None else max(best, v)
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.integers(min_value=-(10**15), max_value=10**15), min_size=0, max_size=40, unique=True),
    values=st.lists(st.integers(0, 100), min_size=40, max_size=40),
    block_rows=st.sampled_from([1, 7, 20, 1 << 20]),
)
def test_prior_max_matches_sequential_scan(spark, orders, values, block_rows):
    # Made-up order values for the test, spread sparsely over a huge range.
    rows = list(zip(orders, values))
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.prior_max for r in prior_max(df, [], "o", "v", block_rows=block_rows).collect()}
    assert got == sequential(rows)


@pytest.mark.parametrize("block_rows", [1, 7, 1 << 20])
def test_evenly_spaced_orders(spark, block_rows):
    rows = [(i * 13, (i * 7) % 11) for i in range(50)]
    df = spark.createDataFrame(rows, "o long, v long")
    got = {r.o: r.prior_max for r in prior_max(df, [], "o", "v", block_rows=block_rows).collect()}
    assert got == sequential(rows)


def test_an_outlying_order_value_leaves_the_blocks_balanced(spark):
    df = spark.createDataFrame([(i,) for i in [*range(999), 10**15]], "o long")
    sizes = [r["count"] for r in in_blocks(df, "o", 100).groupBy("_blk").count().collect()]
    assert len(sizes) == 10 and max(sizes) <= 200
