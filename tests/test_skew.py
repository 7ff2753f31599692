"""The hot-key split and checked broadcasts never change a join's rows."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.skew import find_hot_keys, fits_broadcast, key_join, row_counts, split_by_keys, spread

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
left_rows = st.lists(st.tuples(keys, st.integers(0, 9)), min_size=0, max_size=30)
right_rows = st.lists(st.tuples(keys, st.integers(0, 9)), min_size=0, max_size=8)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=left_rows, right=right_rows, hot_rows=st.integers(1, 4))
def test_split_equals_plain_join(spark, how, left, right, hot_rows):
    lhs = spark.createDataFrame(left, "k long, v long")
    rhs = spark.createDataFrame(right, "rk long, w long")
    plain = Counter(tuple(r) for r in lhs.join(rhs, lhs.k == rhs.rk, how).collect())
    split = key_join(lhs, rhs, "k", "rk", how=how, hot_rows=hot_rows, right_rows=len(right), broadcast_bytes=0)
    assert Counter(tuple(r) for r in split.collect()) == plain


def test_hot_keys_are_bounded_and_heaviest_first(spark):
    # Made-up keys for the test: key 7 is the heaviest, key 3 next, null never counts.
    df = spark.createDataFrame([(7,)] * 5 + [(3,)] * 3 + [(1,)] + [(None,)] * 9, "k long")
    assert find_hot_keys(df, "k", hot_rows=2, max_hot_keys=1) == [7]
    assert find_hot_keys(df, "k", hot_rows=2) == [7, 3]
    assert find_hot_keys(df, "k", hot_rows=100) == []


def test_row_counts_and_spread(spark):
    a = spark.range(10).toDF("x")
    b = spark.range(3).toDF("y")
    assert row_counts({"a": a, "b": b}) == {"a": 10, "b": 3}
    one = a.coalesce(1)
    assert spread(one).rdd.getNumPartitions() >= one.rdd.getNumPartitions()
    assert sorted(r.x for r in spread(one).collect()) == list(range(10))


def test_oversized_parent_is_shuffled_not_broadcast(spark):
    from pyspark.sql import types as T

    from ledgerline.operators.skew import estimated_row_bytes

    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.IntegerType())])
    assert estimated_row_bytes(schema) == 16 + 8 + 32 + 4
    lhs = spark.range(100).toDF("k")
    rhs = spark.range(10).toDF("rk")
    small = key_join(lhs, rhs, "k", "rk", hot_rows=None, right_rows=10)
    big = key_join(lhs, rhs, "k", "rk", hot_rows=None, right_rows=10**9)
    plan = lambda df: spark.sparkContext._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
    assert "BroadcastHashJoin" in plan(small)
    assert "SortMergeJoin" in plan(big) and "BroadcastHashJoin" not in plan(big)
    assert sorted(r.k for r in big.collect()) == list(range(10))


def test_long_texts_are_measured_before_a_broadcast(spark):
    rows = spark.range(10).select(F.col("id").alias("rk"), F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(rows, 10, 20_000)
    assert not fits_broadcast(rows, 10, 5_000)


def test_hot_keys_are_salted_and_each_side_is_read_once(spark, tmp_path):
    # Made-up rows: key 0 holds half of them.
    spark.range(2000).selectExpr("if(id % 2 = 0, 0, id) AS k", "id AS v").write.parquet(str(tmp_path / "many"))
    spark.range(2000).selectExpr("id AS rk", "id * 2 AS w").write.parquet(str(tmp_path / "keyed"))
    many, keyed = (spark.read.parquet(str(tmp_path / name)) for name in ("many", "keyed"))
    joined = key_join(many, keyed, "k", "rk", hot_rows=500, right_rows=2000, broadcast_bytes=0)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2 and "Union" not in plan and "_left_salt" in plan
    assert joined.count() == 2000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # such small partitions are merged otherwise
    try:
        assert joined.where("k = 0").select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_rows_without_a_listed_key_are_kept_from_the_join(spark):
    # Made-up keys for the test, with one that is null.
    left = spark.range(10_000).selectExpr("if(id = 9999, null, id) AS k", "id AS v")
    right = spark.range(0, 20_000, 50).toDF("rk")
    maybe, without = split_by_keys(left, right, "k", "rk", 400)
    kept = {r.v for r in maybe.collect()}
    assert kept >= set(range(0, 10_000, 50)) and len(kept) < 1_500
    assert sorted(r.v for r in without.collect()) == [v for v in range(10_000) if v not in kept]
