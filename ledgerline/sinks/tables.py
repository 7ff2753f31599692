"""Parquet tables written by jobs: the clean/quarantine split of the transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def write_quarantine(annotated: DataFrame, folder: str) -> tuple[str, str]:
    """Write clean rows and quarantined rows (with reasons) as two Parquet tables.

    The annotated rows are materialised once with a reliable checkpoint in the
    shared folder, and both tables are written from it; both writes replace what
    their folder held, so a rerun gives the same two tables.
    """
    clean_path, quarantine_path = f"{folder}/clean", f"{folder}/quarantine"
    ensure_checkpoint_dir(annotated.sparkSession)
    annotated = annotated.checkpoint(eager=True)
    annotated.where(~F.col("quarantined")).drop("reasons", "quarantined").write.mode("overwrite").parquet(clean_path)
    annotated.where(F.col("quarantined")).drop("quarantined").write.mode("overwrite").parquet(quarantine_path)
    return clean_path, quarantine_path


def read_quarantine(spark: SparkSession, clean_path: str, quarantine_path: str) -> DataFrame:
    """Both tables as one: clean rows with an empty reason list, quarantined rows with theirs."""
    clean = spark.read.parquet(clean_path).withColumn("reasons", F.array().cast("array<string>")).withColumn("quarantined", F.lit(False))
    held = spark.read.parquet(quarantine_path).withColumn("quarantined", F.lit(True))
    return clean.unionByName(held)
