"""Parquet output of the flat view, partitioned by transaction month.

Writing uses dynamic partition overwrite: a run replaces exactly the month
folders it writes and leaves every other month as it was, so a late correction
of one month does not rewrite the history. Rows without a transaction time go to
a partition of their own (Hive's default partition), which reads back as null.

No repartition by month is added: one month may hold a large share of the rows,
and each task already writes its own files per month after a local sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH = "mes"


def with_month(flat: DataFrame, time_column: str = "data_movimento") -> DataFrame:
    """Add ``mes``: the first 7 characters (yyyy-MM) of the transaction time as text."""
    return flat.withColumn(MONTH, F.substring(F.col(time_column).cast("string"), 1, 7))


def write_by_month(df: DataFrame, folder: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace the months in ``df``. Rows are gathered by month first (large months are split), so each has few files.

    ``finish`` makes the written rows from the gathered ones: text takes more room in a shuffle than the values it shows.
    """
    finish(df.hint("rebalance", MONTH)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(folder)


def read_by_month(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Read the dataset back with every column as text, the month included."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, MONTH]])
    return spark.read.schema(schema).parquet(folder).select(*columns, MONTH)
