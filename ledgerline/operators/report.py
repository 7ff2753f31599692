"""The check report: one row per rule and subject with its violation count.

Checks aggregate first and unpivot afterwards, so a whole family of rules over
one table costs one scan and one aggregation, and a report never stops at the
first failure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("rule", "subject", "violations", "passed")


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true, as a bigint (null conditions do not count)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def unpivot(aggregated: DataFrame, items: list[tuple[str, str, str]], keys: tuple[str, ...] = ()) -> DataFrame:
    """Turn aggregate columns into report rows.

    ``items`` holds ``(rule, subject, column)``: each column of ``aggregated`` becomes
    one row with that rule and subject. ``keys`` columns are kept in front.
    """
    structs = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(subject).alias("subject"),
            F.coalesce(F.col(column).cast("long"), F.lit(0).cast("long")).alias("violations"),
        )
        for rule, subject, column in items
    ]
    out = aggregated.select(*keys, F.inline(F.array(*structs)))
    return out.withColumn("passed", F.col("violations") == 0)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
