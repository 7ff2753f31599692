"""The full-refresh export job, its gated variant and its run metrics.

``run_export`` reads the four source tables with their declared schemas, flattens
them and publishes the flat view as CSV: one named file when the cap is 1,
otherwise a folder of at most ``cap`` part files. A rerun replaces the previous
export only after the new one is written; a failed run keeps it.

Run it with ``spark-submit`` (ship the package with ``--py-files``)::

    spark-submit --py-files ledgerline.zip ledgerline/plans/export_job.py \\
        --parquet-source /data/extract --target /exports/movimento_flat.csv --cap 1

or, for a database, ``--jdbc-url`` and ``--jdbc-driver``, with the user and
password in ``LEDGERLINE_JDBC_USER`` and ``LEDGERLINE_JDBC_PASSWORD``. Passwords
are never taken from the command line. Card numbers are exported in full.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import audits
from ledgerline.operators.flatten import flatten, flatten_measured
from ledgerline.operators.report import union_all
from ledgerline.operators.skew import configure_session, row_counts
from ledgerline.session import ensure_checkpoint_dir, new_work_path
from ledgerline.sinks.csv import DEFAULT, CsvDialect, export_folder, export_single_csv
from ledgerline.sources.tables import JdbcSource, ParquetSource, Source, as_source, read_source_tables
from ledgerline.spec import CARD_VIEW


def run_export(spark: SparkSession, source: Source | str, target: str, cap: int = 1, dialect: CsvDialect = DEFAULT) -> str:
    """Flatten the source and publish it at ``target``; returns the published path."""
    tables = read_source_tables(spark, source)
    return publish(spark, flatten(tables), target, cap, dialect)


def run_export_rows(spark: SparkSession, source: Source | str, target: str, cap: int = 1, dialect: CsvDialect = DEFAULT) -> DataFrame:
    """Run the export and return the rows it wrote, i.e. the flat view that went to the file."""
    ensure_checkpoint_dir(spark)
    flat = flatten(read_source_tables(spark, source)).checkpoint()
    publish(spark, flat, target, cap, dialect)
    return flat


def publish(spark: SparkSession, flat: DataFrame, target: str, cap: int = 1, dialect: CsvDialect = DEFAULT) -> str:
    if cap < 1:
        raise ValueError("the file cap must be at least 1")
    if cap == 1:
        return export_single_csv(spark, flat, target, dialect)
    return export_folder(spark, flat, target, cap, dialect)


def gate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys, foreign keys and NOT NULL columns: what must hold before an export."""
    return union_all([audits.primary_key_report(tables), audits.foreign_key_report(tables), audits.not_null_report(tables)])


def gated_export(spark: SparkSession, source: Source | str, target: str, cap: int = 1, dialect: CsvDialect = DEFAULT) -> DataFrame:
    """Audit first; export only if every audit passes. Returns the report with ``exported``.

    The report has one row per rule and subject (20 rows), so collecting it to
    decide is bounded; when any rule fails nothing is written and the previous
    export stays as it was.
    """
    tables = read_source_tables(spark, source)
    rows = gate_report(tables).collect()
    passed = all(r.passed for r in rows)
    if passed:
        publish(spark, flatten(tables), target, cap, dialect)
    schema = "rule string, subject string, violations bigint, passed boolean, exported boolean"
    return spark.createDataFrame([(r.rule, r.subject, r.violations, r.passed, passed) for r in rows], schema)


def export_with_metrics(spark: SparkSession, source: Source | str, target: str, cap: int = 1, dialect: CsvDialect = DEFAULT) -> DataFrame:
    """Run the export and return its metrics, which all describe the rows that this run read and wrote.

    The smaller tables are read once, into a snapshot that is both joined and counted. The
    transactions are counted while they are written, so a source that changes meanwhile or
    afterwards alters no figure.
    """
    tables = read_source_tables(spark, source)
    parents = {name: _snapshot(spark, df, name) for name, df in tables.items() if name != CARD_VIEW.fact_table}
    flat, observed = flatten_measured({**tables, **parents})
    publish(spark, flat, target, cap, dialect)
    seen, counted = observed.get, row_counts(parents)
    values = [(f"rows_{CARD_VIEW.fact_table}", seen["read"])]
    values += [(f"rows_{name}", counted[name]) for name in parents]
    values += [
        ("rows_written", seen["written"]),
        ("transactions_dropped", seen["dropped"]),
        ("transactions_multiplied", seen["multiplied"]),
        ("surplus_rows", seen["written"] - (seen["read"] - seen["dropped"])),
    ]
    return spark.createDataFrame(values, "metric string, value bigint")


def _snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, f"snapshot/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Export the flat card-transaction view as CSV.")
    src = p.add_mutually_exclusive_group(required=True)
    src.add_argument("--parquet-source", help="folder with one <table>.parquet per source table")
    src.add_argument("--jdbc-url", help="JDBC URL of the source database")
    p.add_argument("--jdbc-driver", default="org.postgresql.Driver")
    p.add_argument("--jdbc-partition-column", default="id", help="whole-number column whose ranges are read at once")
    p.add_argument("--jdbc-partitions", type=int, default=16, help="ranges, and so connections, for each table (default 16)")
    p.add_argument("--target", required=True, help="file to publish (cap 1) or folder of part files")
    p.add_argument("--cap", type=int, default=1, help="maximum number of part files (default 1)")
    p.add_argument("--dialect", choices=["default", "rfc4180"], default="default")
    p.add_argument("--gated", action="store_true", help="export only if the key and not-null audits pass")
    return p.parse_args(argv)


def source_of(args: argparse.Namespace) -> Source:
    if args.parquet_source:
        return ParquetSource(args.parquet_source)
    return JdbcSource(args.jdbc_url, args.jdbc_driver, partition_column=args.jdbc_partition_column, num_partitions=args.jdbc_partitions)


def main(argv: list[str] | None = None) -> None:
    from ledgerline.sinks.csv import RFC4180

    args = _parse_args(argv)
    spark = SparkSession.builder.appName("ledgerline-export").getOrCreate()
    configure_session(spark)
    source = source_of(args)
    dialect = RFC4180 if args.dialect == "rfc4180" else DEFAULT
    if args.gated:
        report = gated_export(spark, as_source(source), args.target, args.cap, dialect)
        report.show(truncate=False)
    else:
        run_export(spark, source, args.target, args.cap, dialect)
    spark.stop()


if __name__ == "__main__":
    main()
