"""Relational source tables read over JDBC, in parallel ranges of a numeric column.

Credentials come from arguments or from the environment (``LEDGERLINE_JDBC_USER``
and ``LEDGERLINE_JDBC_PASSWORD``), never from a command line. Timestamps are read
without a time zone (``preferTimestampNTZ``), so the session zone cannot shift
wall-clock values. With a partition column, Spark issues ``num_partitions``
range queries; the bounds only set the stride, and rows outside them are still
read by the first and last ranges.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

USER_ENV = "LEDGERLINE_JDBC_USER"
PASSWORD_ENV = "LEDGERLINE_JDBC_PASSWORD"


@dataclass(frozen=True)
class JdbcPartitioning:
    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int

    def __post_init__(self):
        if self.num_partitions < 1:
            raise ValueError("num_partitions must be at least 1")
        if self.upper_bound < self.lower_bound:
            raise ValueError("upper_bound must not be below lower_bound")


def credentials(user: str | None = None, password: str | None = None) -> tuple[str | None, str | None]:
    """Explicit credentials win; otherwise the environment supplies them."""
    return (user if user is not None else os.environ.get(USER_ENV), password if password is not None else os.environ.get(PASSWORD_ENV))


def jdbc_options(
    url: str,
    table: str,
    driver: str,
    user: str | None = None,
    password: str | None = None,
    partitioning: JdbcPartitioning | None = None,
    fetch_size: int = 10_000,
) -> dict[str, str]:
    user, password = credentials(user, password)
    opts = {
        "url": url,
        "dbtable": table,
        "driver": driver,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if partitioning is not None:
        opts.update(
            partitionColumn=partitioning.column,
            lowerBound=str(partitioning.lower_bound),
            upperBound=str(partitioning.upper_bound),
            numPartitions=str(partitioning.num_partitions),
        )
    return opts


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    driver: str,
    user: str | None = None,
    password: str | None = None,
    partitioning: JdbcPartitioning | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table; with ``partitioning`` the read runs as parallel range queries."""
    return spark.read.format("jdbc").options(**jdbc_options(url, table, driver, user, password, partitioning, fetch_size)).load()


def bounds_query(table: str, column: str) -> str:
    """A one-row subquery with the minimum and maximum of ``column``, usable as ``dbtable``."""
    return f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"


def partitioning_for(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    driver: str,
    num_partitions: int,
    user: str | None = None,
    password: str | None = None,
) -> JdbcPartitioning | None:
    """Range partitioning over the table's actual id range (None for an empty table).

    The database answers one small aggregate; the bounds only set the stride, so
    rows added after this query are still read by the first and last ranges.
    """
    row = read_table(spark, url, bounds_query(table, column), driver, user, password).first()
    # Read by position: some databases upper-case unquoted aliases.
    if row is None or row[0] is None:
        return None
    return JdbcPartitioning(column, int(row[0]), int(row[1]), num_partitions)
