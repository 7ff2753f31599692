"""Loading the source tables with their declared schemas.

A *source* is where the four tables live: a folder of Parquet extracts
(``ParquetSource``) or a relational database (``JdbcSource``). Either way every
table comes back with the column names and types of its ``TableSpec``; the casts
are projections, so column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.jdbc import JdbcPartitioning, partitioning_for, read_table
from ledgerline.spec import EXPORT_LINES_SCHEMA, MOVIMENTO_CDC_SCHEMA, SOURCE_TABLES, TABLES_BY_NAME, TableSpec


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class ParquetSource:
    """A folder holding one ``<table>.parquet`` per table."""

    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def raw(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def stream_path(self, table: str) -> str:
        """A glob matching exactly the table's file or folder, for a file stream source."""
        return self.path(table)[:-1] + "[t]"

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """The table read with its declared schema (no schema inference from file footers)."""
        return conform_schema(spark.read.schema(spec.schema).parquet(self.path(spec.name)), spec.schema)


@dataclass(frozen=True)
class JdbcSource:
    """A relational database reached by URL; credentials from arguments or the environment.

    Tables without a ``partitioning`` of their own are read in ``num_partitions`` ranges of
    ``partition_column`` at once, or through one connection when that is 1.
    """

    url: str
    driver: str
    user: str | None = None
    password: str | None = None
    partitioning: dict[str, JdbcPartitioning] = field(default_factory=dict)
    fetch_size: int = 10_000
    partition_column: str = "id"
    num_partitions: int = 1

    def raw(self, spark: SparkSession, table: str) -> DataFrame:
        ranges = self.partitioning.get(table)
        if ranges is None and self.num_partitions > 1:
            ranges = partitioning_for(spark, self.url, table, self.partition_column, self.driver, self.num_partitions, self.user, self.password)
        return read_table(spark, self.url, table, self.driver, self.user, self.password, ranges, self.fetch_size)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        return conform_schema(self.raw(spark, spec.name), spec.schema)


Source = ParquetSource | JdbcSource


def as_source(source: Source | str) -> Source:
    return ParquetSource(source) if isinstance(source, str) else source


def read_source_tables(spark: SparkSession, source: Source | str) -> dict[str, DataFrame]:
    """The four source tables by name, each with its declared schema."""
    src = as_source(source)
    return {spec.name: src.read(spark, spec) for spec in SOURCE_TABLES}


def read_source_table(spark: SparkSession, source: Source | str, name: str) -> DataFrame:
    return as_source(source).read(spark, TABLES_BY_NAME[name])


def read_landed_tables(spark: SparkSession, source: Source | str) -> dict[str, DataFrame]:
    """The four source tables as they land in text (``<table>_landed``), by the table's own name."""
    return {spec.name: as_source(source).raw(spark, f"{spec.name}_landed").select("row_no", *spec.column_names) for spec in SOURCE_TABLES}


def read_change_feed(spark: SparkSession, source: Source | str, table: str = "movimento_cdc") -> DataFrame:
    return conform_schema(as_source(source).raw(spark, table), MOVIMENTO_CDC_SCHEMA)


def read_export_lines(spark: SparkSession, source: Source | str, table: str = "flat_export_lines") -> DataFrame:
    return conform_schema(as_source(source).raw(spark, table), EXPORT_LINES_SCHEMA)
