"""What a card had done before each of its transactions, as training rows for fraud models.

Only strictly earlier transactions of the same card count, so later ones never change a row.
A busy card may hold a large share of all rows, so no task ever gets a whole card. Rows are
grouped by card and hour, and each group is given three things besides its own rows:

* one summary of the card's earlier hours (counts and sums of the last 24 and 720 of them),
  taken from hourly totals;
* the card's rows from exactly 24 and 720 hours before, moved to this hour: those that lie
  before a row here have just dropped out of its span and are taken off the summary again;
* the first time of each merchant that the card used for the first time in this hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(20,2)"
HOUR = 3_600_000_000
DAY_HOURS, MONTH_HOURS = 24, 720


def micros(time: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's zone."""
    since = time - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (since.cast("decimal(20,6)") * 1_000_000).cast("long")


def _hour(at: Column) -> Column:
    return F.call_function("div", at - F.pmod(at, F.lit(HOUR)), F.lit(HOUR))


def _earlier_hours(rows: DataFrame) -> DataFrame:
    """For each hour in which a card has rows, the totals of the hours before it."""
    hours = rows.groupBy("id_cartao", "hour").agg(F.count(F.lit(1)).alias("n"), F.count("amount").alias("amounts"), F.sum("amount").alias("total"), F.max("data_movimento").alias("last"))
    by_card = Window.partitionBy("id_cartao").orderBy("hour")
    day, month = by_card.rangeBetween(-DAY_HOURS, -1), by_card.rangeBetween(-MONTH_HOURS, -1)
    return hours.select(
        "id_cartao",
        "hour",
        # Just before the hour, and so before each of its rows.
        (F.col("hour") * HOUR - 1).alias("at"),
        F.sum("n").over(day).alias("day_rows"),
        F.sum("n").over(month).alias("month_rows"),
        F.sum("amounts").over(month).alias("month_amounts"),
        F.sum("total").over(month).cast(AMOUNT).alias("month_total"),
        F.max("last").over(by_card.rowsBetween(Window.unboundedPreceding, -1)).alias("last"),
    )


def transaction_features(movimento: DataFrame) -> DataFrame:
    """Every transaction with its card's earlier rows of the last 24 hours and 30 days, the last one, and whether the merchant is new.

    Rows at the same time are not earlier than each other. A row without card or time has no
    earlier rows. Repeated rows count as often as they occur.
    """
    kept = ("id", "id_cartao", "data_movimento", "vlr_transacao")
    placed = F.col("id_cartao").isNotNull() & F.col("data_movimento").isNotNull()
    at = micros(F.col("data_movimento"))
    rows = movimento.where(placed).select(*kept, "des_transacao", F.col("vlr_transacao").cast(AMOUNT).alias("amount"), at.alias("at"), _hour(at).alias("hour"))

    own = lambda value: F.when(F.col("moved") == 0, value)
    gone = lambda hours, value: F.when(F.col("moved") == hours, -value)
    one, has_amount = F.lit(1).cast("long"), F.col("amount").isNotNull().cast("long")
    month = lambda value: F.coalesce(own(value), gone(MONTH_HOURS, value))
    events = rows.withColumn("moved", F.explode(F.array(*(F.lit(h) for h in (0, DAY_HOURS, MONTH_HOURS))))).select(
        "id_cartao",
        (F.col("hour") + F.col("moved")).alias("hour"),
        (F.col("at") + F.col("moved") * F.lit(HOUR)).alias("at"),
        F.coalesce(own(one), gone(DAY_HOURS, one)).alias("day_rows"),
        month(one).alias("month_rows"),
        month(has_amount).alias("month_amounts"),
        month(F.col("amount")).alias("month_total"),
        own(F.col("data_movimento")).alias("last"),
        own(F.col("des_transacao")).alias("des_transacao"),
        own(F.struct("id", "data_movimento", "vlr_transacao")).alias("row"),
    )
    firsts = rows.groupBy("id_cartao", "des_transacao").agg(F.min("at").alias("at")).select("*", _hour(F.col("at")).alias("hour"), F.col("at").alias("first"))
    group = events.unionByName(_earlier_hours(rows), allowMissingColumns=True).unionByName(firsts, allowMissingColumns=True)

    before = Window.partitionBy("id_cartao", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    count = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0)).cast("long")
    found = group.select(
        "id_cartao",
        "row",
        count("day_rows").alias("count_24h"),
        count("month_rows").alias("count_30d"),
        F.when(count("month_amounts") > 0, F.sum("month_total").over(before)).cast(AMOUNT).alias("total_30d"),
        F.max("last").over(before).alias("last_movimento"),
        (F.col("at") == F.max("first").over(Window.partitionBy("id_cartao", "hour", "des_transacao"))).alias("is_first"),
    ).where(F.col("row").isNotNull())
    features = ("count_24h", "count_30d", "total_30d", "last_movimento")
    dated = found.select("row.id", "id_cartao", "row.data_movimento", "row.vlr_transacao", *features, F.coalesce("is_first", F.lit(False)).alias("new_merchant"))
    none = [F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(None).cast(AMOUNT), F.lit(None).cast("timestamp_ntz")]
    undated = movimento.where(~placed).select(*kept, *(value.alias(name) for value, name in zip(none, features)), F.lit(True).alias("new_merchant"))
    return dated.unionByName(undated)
