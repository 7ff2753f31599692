"""Mixing documents to target weights by source, language and topic.

Tokens are summed for each combination of the three (a cell). Iterative proportional fitting
scales the cells until their sums meet the target share of every source, language and topic,
and never asks a cell for more tokens than it has. Each document is then kept with the
probability of its cell, the fitted tokens over those at hand.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.sizes import if_small
from ledgerline.operators.components import Rounds

DIMENSIONS = ("source", "lang", "topic")
#: Tokens to keep, as a share of all.
KEEP = 0.6
#: Default targets: each share of the tokens to this power, so that large groups give way to small ones.
SOFTEN = 0.7
#: Rounds end when less than this share of all tokens moves in one. More than ``ROUNDS`` are not tried.
TOLERANCE = 0.002
ROUNDS = 20
NONE = "(none)"
BYTES_PER_TOKEN = 4
#: The first topic whose pattern a text has; others are prose.
TOPICS = {
    "licence": r"[Ll]icen[cs]e|[Cc]opyright|LICEN[CS]E|COPYRIGHT",
    "table": r"\|\s",
    "contact": r"@[\w-]+\.\w",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    return F.coalesce(*(F.when(F.coalesce(text.rlike(pattern), F.lit(False)), F.lit(name)) for name, pattern in topics.items()), F.lit("prose"))


def token_estimate(text: Column) -> Column:
    """Tokens of a text, by its bytes in UTF-8."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def soft_targets(cells: DataFrame, dimension: str, power: float = SOFTEN) -> DataFrame:
    """The target weight of each value of a dimension: its tokens to a power below one."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))


def _fit(cells: DataFrame, dimension: str, wanted: DataFrame) -> DataFrame:
    """One step: scale the cells of each value of ``dimension`` to its target, within the tokens at hand."""
    sums = cells.groupBy(dimension).agg(F.sum("fitted").alias("sum"))
    scaled = F.when(F.col("sum") > 0, F.col("fitted") * F.col("target") / F.col("sum")).otherwise(0.0)
    return cells.join(sums.join(wanted, dimension), dimension).withColumn("fitted", F.least(scaled, F.col("tokens"))).select(*DIMENSIONS, "tokens", "fitted", "before")


def calibrate(cells: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """The probability of each cell: ``source, lang, topic, probability``.

    ``cells``: ``source, lang, topic, tokens``. ``targets``: for a dimension, a table of its values
    and their ``target`` weights (scaled to shares; values without one get none); dimensions left
    out get ``soft_targets``. Targets beyond the tokens at hand are met as far as those go.
    Warns if the weights have not settled after the last round.
    """
    cells = Rounds("mixing").store(cells.select(*DIMENSIONS, F.col("tokens").cast("double").alias("tokens")))
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    wanted = {}
    for name in DIMENSIONS:
        target = (targets or {}).get(name)
        values = cells.select(name).distinct().join(soft_targets(cells, name) if target is None else target, name, "left")
        values = Rounds("mixing").store(values.select(name, F.coalesce("target", F.lit(0.0)).alias("target")))
        whole = values.agg(F.sum("target")).first()[0] or 1.0
        wanted[name] = values.withColumn("target", F.col("target") * keep * total / whole)
    fitted, rounds = cells.withColumn("fitted", keep * F.col("tokens")), Rounds("mixing")
    for _ in range(ROUNDS):
        fitted = fitted.withColumn("before", F.col("fitted"))
        for name in DIMENSIONS:
            fitted = rounds.store(_fit(fitted, name, wanted[name]))
        if (fitted.agg(F.sum(F.abs(F.col("fitted") - F.col("before")))).first()[0] or 0.0) <= TOLERANCE * total:
            break
    else:
        warnings.warn(f"the mix still moves more than {TOLERANCE:.1%} of the tokens after {ROUNDS} rounds", stacklevel=2)
    return fitted.select(*DIMENSIONS, F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(F.lit(keep)).alias("probability"))


def mix(docs: DataFrame, targets: Mapping[str, DataFrame] | None = None, keep: float = KEEP, id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs (text, source, lang, ...)`` with its cell, probability and whether it is kept.

    Returns ``row`` (a struct of all columns of ``docs``), ``source, lang, topic, tokens, probability,
    kept``. A null source or language is a value of its own, null texts have no tokens. Rows that
    repeat both id and text share their fate.
    """
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(NONE)).alias(c)
    luck = F.pmod(F.xxhash64(F.col(id_col), F.col("text"), F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    read = docs.select(F.struct(*docs.columns).alias("row"), known("source"), known("lang"), topic_of(F.col("text")).alias("topic"), token_estimate(F.col("text")).alias("tokens"), luck.alias("luck"))
    cells = read.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    chances = if_small(calibrate(cells, targets, keep))
    found = read.join(chances, list(DIMENSIONS))
    return found.select("row", *DIMENSIONS, "tokens", "probability", (F.col("luck") < F.col("probability")).alias("kept"))
