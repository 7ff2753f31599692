"""How far the values of the flat view move from one month to the next.

Values are counted per month first, so all later steps see each distinct value once. Two
months are compared by whole numbers (a value's count in one month times the other month's
rows), which makes the distances exact and the same however the work is divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.flatten import flatten_typed
from ledgerline.operators.skew import DEFAULT_HOT_ROWS
from ledgerline.operators.spend import month_of

NUMBERS = ("idade_associado", "vlr_transacao_movimento")
TEXTS = ("tipo_conta", "des_transacao_movimento")
#: Values of one running sum: all numbers of two decimals within so many units.
RANGE = 1_000
EXACT = "decimal(38,0)"


def _value_counts(flat: DataFrame) -> DataFrame:
    """How often each value occurs: ``mes, column_name, number, text, n``."""
    cell = lambda name, number, text: F.struct(F.lit(name).alias("column_name"), number.cast("decimal(18,2)").alias("number"), text.cast("string").alias("text"))
    none = F.lit(None)
    cells = [cell(c, F.col(c), none) for c in NUMBERS] + [cell(c, none, F.col(c)) for c in TEXTS]
    dated = flat.where(F.col("data_movimento").isNotNull())
    return dated.select(month_of(F.col("data_movimento")).alias("mes"), F.inline(F.array(*cells))).groupBy("mes", "column_name", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def _largest_gap(change: DataFrame) -> DataFrame:
    """For numbers, the largest absolute running sum of ``change`` over rising values.

    The sum runs within ranges of values and is carried over from range to range.
    """
    place = F.floor(F.col("number") / RANGE).alias("place")
    ranges = change.groupBy("mes", "column_name", place).agg(F.sum("change").cast(EXACT).alias("moved"))
    before = Window.partitionBy("mes", "column_name").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("mes", "column_name", "place", F.coalesce(F.sum("moved").over(before), F.lit(0)).cast(EXACT).alias("carried"))
    within = Window.partitionBy("mes", "column_name", "place").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    running = change.select("*", place).select("mes", "column_name", "place", F.sum("change").over(within).cast(EXACT).alias("sum"))
    return running.join(carried, ["mes", "column_name", "place"]).groupBy("mes", "column_name").agg(F.max(F.abs(F.col("sum") + F.col("carried"))).alias("gap"))


def monthly_value_drift(tables: dict[str, DataFrame], hot_rows: int | None = DEFAULT_HOT_ROWS) -> DataFrame:
    """Each month's share of nulls and distance from the month before it, for two numbers and two texts of the flat view.

    The month before is the latest earlier one with rows. Numbers: the largest difference between the
    shares of values up to any value. Texts: half the summed differences between the values' shares.
    """
    counts = _value_counts(flatten_typed(tables, hot_rows=hot_rows)).checkpoint()
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    months = counts.groupBy("mes", "column_name").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("known"))
    order = Window.partitionBy("column_name").orderBy("mes")
    months = months.select("*", F.lag("known").over(order).alias("known_before"), F.lead("mes").over(order).alias("next"), F.lead("known").over(order).alias("known_next")).checkpoint()

    exact = lambda c: F.col(c).cast("decimal(19,0)")
    sides = F.array(
        F.struct(F.col("mes").alias("to"), (exact("n") * exact("known_before")).cast(EXACT).alias("part")),
        F.struct(F.col("next").alias("to"), (-exact("n") * exact("known_next")).cast(EXACT).alias("part")),
    )
    parts = counts.where(known).join(months, ["mes", "column_name"]).select("column_name", "number", "text", F.inline(sides)).where("to is not null and part is not null")
    change = parts.groupBy(F.col("to").alias("mes"), "column_name", "number", "text").agg(F.sum("part").cast(EXACT).alias("change"))
    numbers = _largest_gap(change.where(F.col("column_name").isin(*NUMBERS)))
    texts = change.where(F.col("column_name").isin(*TEXTS)).groupBy("mes", "column_name").agg((F.sum(F.abs("change")).cast("double") / 2).alias("gap"))
    gaps = numbers.select("mes", "column_name", F.col("gap").cast("double").alias("gap")).unionByName(texts)

    both = F.col("known").cast("double") * F.col("known_before")
    distance = F.when(both > 0, F.coalesce("gap", F.lit(0.0)) / both)
    nulls = (F.col("rows") - F.col("known")) / F.col("rows")
    return months.where("known_before is not null").join(gaps, ["mes", "column_name"], "left").select("mes", "column_name", "rows", nulls.alias("null_share"), distance.alias("distance"))
