"""Exported CSV files read back as all-text DataFrames, for quality checks.

``read_text_csv`` reads one file or a folder of part files written with a header:
every value stays text (no type inference), header names lose surrounding
whitespace, and the common missing-value tokens (``NA``, ``null``, ``#N/A``, ...)
read as null, as analysts' CSV tools read them. A missing path fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import NULL_TOKENS, null_if_token
from ledgerline.sinks.csv import DEFAULT, CsvDialect


def strip_names(df: DataFrame) -> DataFrame:
    """Header names without surrounding whitespace; case and order are kept."""
    return df.toDF(*[name.strip() for name in df.columns])


def read_text_csv(spark: SparkSession, path: str, dialect: CsvDialect = DEFAULT, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """All-text scan of CSV written in ``dialect``: names stripped, tokens read as null."""
    raw = spark.read.options(**dialect.read_options()).csv(path)
    stripped = strip_names(raw)
    return stripped.select([null_if_token(F.col(f"`{c}`"), null_tokens).alias(c) for c in stripped.columns])
