"""The merchant table: one row per merchant, however its name is written.

Descriptions are counted per exact text and card first, so the names are only worked
out for distinct pairs, and a merchant with very many transactions is a few rows by then.
"""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def without_marks(text: Column) -> Column:
    """Text in canonical decomposition without combining marks (``São`` gives ``Sao``)."""

    def strip(texts: pa.Array) -> pa.Array:
        plain = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if not unicodedata.category(c).startswith("M"))
        return pa.array([t if t is None or t.isascii() else plain(t) for t in texts.to_pylist()], pa.string())

    strip.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(strip, "string")(text)


def merchant_name(description: Column) -> Column:
    """The name under which spellings meet: no accents, upper case, words of letters and digits with one space between."""
    return F.trim(F.regexp_replace(F.upper(without_marks(description)), r"[^\p{L}\p{Nd}]+", " "))


def merchant_dimension(movimento: DataFrame) -> DataFrame:
    """One row per merchant: its most frequent spelling, spellings, cards, transactions and total amount.

    Descriptions without a letter or digit name no merchant. Among spellings of equal frequency the lowest
    by code point is the name. ``total`` is null if no transaction has an amount.
    """
    exact = lambda column: F.sum(column).cast("decimal(20,2)").alias("total")
    pairs = movimento.where("des_transacao is not null").groupBy("des_transacao", "id_cartao").agg(F.count(F.lit(1)).alias("n"), exact("vlr_transacao"))
    pairs = pairs.withColumn("merchant", merchant_name(F.col("des_transacao"))).where("merchant <> ''")
    spellings = pairs.groupBy("merchant", "des_transacao").agg(F.sum("n").alias("n"), exact("total"))
    merchants = spellings.groupBy("merchant").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "des_transacao"))["des_transacao"].alias("name"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("transactions"),
        exact("total"),
    )
    cards = pairs.select("merchant", "id_cartao").distinct().groupBy("merchant").agg(F.count("id_cartao").alias("cards"))
    return merchants.join(cards, "merchant").select("merchant", "name", "spellings", "cards", "transactions", "total")
