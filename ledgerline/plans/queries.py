"""Named jobs over a source: each takes ``(spark, source)`` and returns a DataFrame.

``source`` is a folder of Parquet extracts (one ``<table>.parquet`` per table) or a
``ledgerline.sources.tables`` source object. These are the entry points a
scheduler or a notebook calls; each one only wires tables into operators, so the
operators stay reusable on any DataFrames.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.render import decimal_text, integer_text, long_text, timestamp_text
from ledgerline.functions.text import is_blank, to_number
from ledgerline.operators import audits, drift, file_checks, landed, lineage, linked_members, merchants, prior_activity, pseudonyms
from ledgerline.operators import flatten as flat_ops
from ledgerline.operators.report import union_all
from ledgerline.plans import export_job
from ledgerline.session import ensure_checkpoint_dir, new_work_path
from ledgerline.sinks import parquet as parquet_sink
from ledgerline.sinks.tables import read_quarantine, write_quarantine
from ledgerline.sources import csv_files, export_lines
from ledgerline.sources.tables import Source, as_source, read_change_feed, read_export_lines, read_landed_tables, read_source_table, read_source_tables
from ledgerline.spec import FLAT_COLUMNS
from ledgerline.streaming import card_bursts, cdc_stream


def _tables(spark: SparkSession, source: Source | str) -> dict[str, DataFrame]:
    return read_source_tables(spark, source)


# The flat view and its joins.


def flatten_transactions(spark: SparkSession, source: Source | str) -> DataFrame:
    """One text row per card transaction: card, the card's account and the card holder."""
    return flat_ops.flatten(_tables(spark, source))


def project_rename(spark: SparkSession, source: Source | str) -> DataFrame:
    """The flat view before rendering, with source types kept."""
    return flat_ops.flatten_typed(_tables(spark, source))


def join_transaction_card(spark: SparkSession, source: Source | str) -> DataFrame:
    """First hop: each transaction joined to its card."""
    t = _tables(spark, source)
    return flat_ops.transaction_card(t["movimento"], t["cartao"])


def join_card_account(spark: SparkSession, source: Source | str) -> DataFrame:
    """Second hop: transaction-card rows joined to the card's account."""
    t = _tables(spark, source)
    return flat_ops.card_account(t["movimento"], t["cartao"], t["conta"]).drop("card_holder_id")


def join_card_holder(spark: SparkSession, source: Source | str) -> DataFrame:
    """Third hop: rows joined to the card holder, never to the account owner."""
    t = _tables(spark, source)
    return flat_ops.card_holder(t["movimento"], t["cartao"], t["conta"], t["associado"])


def preview_rows(spark: SparkSession, source: Source | str, n: int = 19) -> DataFrame:
    """The first n flat rows in a repeatable order, numbered from 1."""
    return flat_ops.preview(flatten_transactions(spark, source), n)


# Renderings of single columns, as the flat export writes them.


def render_age_text(spark: SparkSession, source: Source | str) -> DataFrame:
    """Member ages as export text: plain digits, a minus sign when negative."""
    a = read_source_table(spark, source, "associado")
    return a.select("id", integer_text(F.col("idade")).alias("idade_text"))


def render_amount_text(spark: SparkSession, source: Source | str) -> DataFrame:
    """Transaction amounts as export text with both decimals kept."""
    m = read_source_table(spark, source, "movimento")
    return m.select("id", decimal_text(F.col("vlr_transacao")).alias("amount_text"))


def render_card_number_text(spark: SparkSession, source: Source | str) -> DataFrame:
    """Card numbers as export text with every digit kept."""
    ct = read_source_table(spark, source, "cartao")
    return ct.select("id", long_text(F.col("num_cartao")).alias("numero_cartao"))


def render_timestamp_text(spark: SparkSession, source: Source | str) -> DataFrame:
    """Transaction times as export text, as stored, with no time-zone shift."""
    m = read_source_table(spark, source, "movimento")
    return m.select("id", timestamp_text(F.col("data_movimento")).alias("data_text"))


def blank_cells(spark: SparkSession, source: Source | str) -> DataFrame:
    """Whether each transaction description is blank (null, empty or Unicode whitespace)."""
    m = read_source_table(spark, source, "movimento")
    return m.select("id", is_blank(F.col("des_transacao")).alias("is_blank"))


# Source constraint audits.


def check_primary_keys(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per table: rows with a null or repeated id."""
    return audits.primary_key_report(_tables(spark, source))


def primary_key_offenders(spark: SparkSession, source: Source | str) -> DataFrame:
    """Every id occurring more than once, with copies and distinct row variants."""
    return audits.primary_key_offenders(_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per edge: child rows whose non-null key finds no parent."""
    return audits.foreign_key_report(_tables(spark, source))


def orphan_key_rows(spark: SparkSession, source: Source | str) -> DataFrame:
    """The child rows whose non-null key finds no parent."""
    return audits.orphan_key_rows(_tables(spark, source))


def check_not_null(spark: SparkSession, source: Source | str) -> DataFrame:
    """Nulls in the twelve declared NOT NULL columns besides the keys."""
    return audits.not_null_report(_tables(spark, source))


def check_types_lengths(spark: SparkSession, source: Source | str) -> DataFrame:
    """Text values longer than their declared maximum length."""
    return audits.length_report(_tables(spark, source))


def source_constraint_audit(spark: SparkSession, source: Source | str) -> DataFrame:
    """Keys, foreign keys, NOT NULL columns and lengths as one report."""
    return audits.source_constraint_report(_tables(spark, source))


def column_profile(spark: SparkSession, source: Source | str) -> DataFrame:
    """Rows, nulls, approximate distinct values, min and max for every source column."""
    return audits.column_profile(_tables(spark, source))


def quarantine_transactions(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Split transactions into a clean table and a quarantine table with reasons; read both back."""
    t = _tables(spark, source)
    annotated = audits.annotate_transactions(t["movimento"], t["cartao"])
    folder = target or new_work_path(spark, "quarantine")
    clean_path, quarantine_path = write_quarantine(annotated, folder)
    return read_quarantine(spark, clean_path, quarantine_path)


# Where rows go in the flatten.


def unmatched_transactions(spark: SparkSession, source: Source | str) -> DataFrame:
    """Transactions the flatten drops, with the first failing hop."""
    t = _tables(spark, source)
    return lineage.unmatched_transactions(t["movimento"], t["cartao"], t["conta"], t["associado"])


def holder_owner_mismatch(spark: SparkSession, source: Source | str) -> DataFrame:
    """Cards whose holder is not their account's owner."""
    t = _tables(spark, source)
    return lineage.holder_owner_mismatch(t["movimento"], t["cartao"], t["conta"])


def duplicate_row_groups(spark: SparkSession, source: Source | str) -> DataFrame:
    """Flat rows occurring more than once, with their number of copies."""
    return lineage.duplicate_row_groups(flat_ops.flatten_typed(_tables(spark, source)))


def flat_view_checks(spark: SparkSession, source: Source | str) -> DataFrame:
    """The export's row checks run directly on the flat view."""
    return lineage.flat_view_checks(flat_ops.flatten_typed(_tables(spark, source)))


# Source tables that land as text.


def check_declared_types(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per landed column: values that do not fit the declared type."""
    return landed.type_report(read_landed_tables(spark, source))


def quarantine_landed_rows(spark: SparkSession, source: Source | str) -> DataFrame:
    """The landed rows that the declared schema refuses, with every reason."""
    return landed.judge(read_landed_tables(spark, source))[1]


def landed_flat_export(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Export the flat view of the accepted landed rows and write the refused ones to a quarantine.

    ``target`` is a folder for ``movimento_flat.csv`` and ``quarantine``. Returns the exported
    rows with the ``row_no`` of their transactions.
    """
    folder = target or new_work_path(spark, "landed_export")
    accepted, refused = landed.judge(read_landed_tables(spark, source))
    refused.write.mode("overwrite").parquet(f"{folder}/quarantine")
    cards, rows = flat_ops.dimension_view(accepted)
    flat = flat_ops.flatten_batch(accepted["movimento"], cards, rows, carry=(("row_no", "row_no"),)).checkpoint()
    export_job.publish(spark, flat.drop("row_no"), f"{folder}/movimento_flat.csv")
    return flat


# The change feed, applied in batch.


def _feed(spark: SparkSession, source: Source | str) -> DataFrame:
    return read_change_feed(spark, source)


def transaction_features(spark: SparkSession, source: Source | str) -> DataFrame:
    """Every transaction with what its card had done before it, to learn fraud models from."""
    return prior_activity.transaction_features(read_source_table(spark, source, "movimento"))


def monthly_value_drift(spark: SparkSession, source: Source | str) -> DataFrame:
    """How far each month's ages, amounts, account types and descriptions have moved from the month before."""
    ensure_checkpoint_dir(spark)
    return drift.monthly_value_drift(_tables(spark, source))


def linked_member_groups(spark: SparkSession, source: Source | str) -> DataFrame:
    """Members connected through common accounts, with the card spending of each group."""
    ensure_checkpoint_dir(spark)
    return linked_members.linked_member_groups(_tables(spark, source))


# Exported flat CSV files, stored as lines.


def _export_lines(spark: SparkSession, source: Source | str) -> DataFrame:
    return read_export_lines(spark, source)


def csv_text_scan(spark: SparkSession, source: Source | str) -> DataFrame:
    """Every field of every well-formed exported record as text named by its header."""
    return export_lines.cells(_export_lines(spark, source))


def strip_header_names(spark: SparkSession, source: Source | str) -> DataFrame:
    """Each exported file's header names, raw and with surrounding whitespace removed."""
    return export_lines.header_names(_export_lines(spark, source))


def csv_malformed_records(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Exported records whose field count differs from their header's, written to a quarantine table."""
    bad = export_lines.malformed_records(_export_lines(spark, source))
    path = target or new_work_path(spark, "malformed_records")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lenient_number_parse(spark: SparkSession, source: Source | str) -> DataFrame:
    """Exported ages and amounts parsed leniently into doubles (null when unparseable)."""
    c = export_lines.cells(_export_lines(spark, source), columns=("idade_associado", "vlr_transacao_movimento"))
    return c.withColumn("number", to_number(F.col("value")))


def conform_types(spark: SparkSession, source: Source | str) -> DataFrame:
    """Exported text turned back into the declared types, non-conforming values nulled and counted."""
    body, _ = export_lines.body_records(_export_lines(spark, source))
    return file_checks.conform_types(body)


def _file_report(spark: SparkSession, source: Source | str, rules: tuple[str, ...]) -> DataFrame:
    body, headers = export_lines.body_records(_export_lines(spark, source))
    parts = []
    row_rules = tuple(r for r in rules if r in ("not_empty", "required", "numeric", "min"))
    if row_rules:
        parts.append(file_checks.record_rules(body, headers).where(F.col("rule").isin(*row_rules)))
    if "no_duplicates" in rules:
        parts.append(file_checks.duplicates_report(body, headers))
    return union_all(parts)


def check_columns(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: header positions that differ from the 11 expected names."""
    return file_checks.columns_report(export_lines.read_headers(_export_lines(spark, source)))


def check_not_empty(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: whether it holds at least one well-formed record."""
    return _file_report(spark, source, ("not_empty",))


def check_required_fields(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: blank card numbers, times, amounts and account types."""
    return _file_report(spark, source, ("required",))


def check_numeric_fields(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: ages and amounts that do not parse as numbers."""
    return _file_report(spark, source, ("numeric",))


def check_min_age(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: ages below zero."""
    return _file_report(spark, source, ("min",))


def check_full_row_duplicates(spark: SparkSession, source: Source | str) -> DataFrame:
    """Per exported file: records in groups of equal records."""
    return _file_report(spark, source, ("no_duplicates",))


def flat_csv_quality_suite(spark: SparkSession, source: Source | str) -> DataFrame:
    """Every quality check on every exported file, as one report."""
    body, headers = export_lines.body_records(_export_lines(spark, source))
    return file_checks.quality_suite(body, headers)


# Exports: CSV folders and files, Parquet by month, gated and measured runs.


def flat_export_job(spark: SparkSession, source: Source | str, target: str | None = None, cap: int = 1) -> DataFrame:
    """The full-refresh export job; returns the rows it wrote (the flat view)."""
    target = target or f"{new_work_path(spark, 'export')}/movimento_flat.csv"
    return export_job.run_export_rows(spark, source, target, cap)


def gated_flat_export(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Audit keys, foreign keys and NOT NULL columns; export only if all pass."""
    target = target or f"{new_work_path(spark, 'gated_export')}/movimento_flat.csv"
    return export_job.gated_export(spark, source, target)


def export_run_metrics(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Run the export and report rows read, written, dropped and multiplied."""
    target = target or f"{new_work_path(spark, 'export_metrics')}/movimento_flat.csv"
    return export_job.export_with_metrics(spark, source, target)


def partitioned_parquet_export(spark: SparkSession, source: Source | str, target: str | None = None) -> DataFrame:
    """Write the flat view as Parquet partitioned by month; read the dataset back."""
    folder = target or new_work_path(spark, "parquet_by_month")
    typed = flat_ops.flatten_typed(_tables(spark, source))
    parquet_sink.write_by_month(parquet_sink.with_month(typed), folder, flat_ops.render)
    return parquet_sink.read_by_month(spark, folder, list(FLAT_COLUMNS))


def merchant_dimension(spark: SparkSession, source: Source | str) -> DataFrame:
    """One row per merchant, however its name is written in the transactions."""
    return merchants.merchant_dimension(read_source_table(spark, source, "movimento"))


# The change feed as a stream.


def cdc_stream_upsert(spark: SparkSession, source: Source | str, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed into the transaction table; return the table once the feed is processed."""
    folder = target or new_work_path(spark, "cdc_stream_upsert")
    feed = cdc_stream.read_feed_stream(spark, as_source(source).stream_path("movimento_cdc"), max_files_per_trigger)
    cdc_stream.upsert_stream(feed, f"{folder}/table", f"{folder}/checkpoint")
    return cdc_stream.current_table(spark, read_source_table(spark, source, "movimento"), f"{folder}/table")


def cdc_stream_upsert_compacted(spark: SparkSession, source: Source | str, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed into the transaction table, fold its log to one change per id, and read the table from that."""
    folder = target or new_work_path(spark, "cdc_stream_upsert_compacted")
    cdc_stream_upsert(spark, source, folder, max_files_per_trigger)
    cdc_stream.compact(spark, f"{folder}/table")
    return cdc_stream.current_table(spark, read_source_table(spark, source, "movimento"), f"{folder}/table")


def cdc_stream_flatten(spark: SparkSession, source: Source | str, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the inserts of the change feed into flat rows; return every row appended."""
    folder = target or new_work_path(spark, "cdc_stream_flatten")
    feed = cdc_stream.read_feed_stream(spark, as_source(source).stream_path("movimento_cdc"), max_files_per_trigger)
    cdc_stream.insert_stream(feed, _tables(spark, source), f"{folder}/sink", f"{folder}/checkpoint")
    return cdc_stream.appended_rows(spark, f"{folder}/sink")


def card_burst_alerts(spark: SparkSession, source: Source | str, target: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the change feed into alerts for cards with quick runs of purchases; return the alerts that hold at its end."""
    folder = target or new_work_path(spark, "card_burst_alerts")
    feed = cdc_stream.read_feed_stream(spark, as_source(source).stream_path("movimento_cdc"), max_files_per_trigger)
    card_bursts.alert_stream(feed, folder)
    return card_bursts.current_alerts(spark, folder)
