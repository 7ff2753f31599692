"""Alerts for cards that make several purchases in quick succession, kept current by a stream.

A burst is a run of a card's purchases, each at most ``gap`` after the one before. Time is
cut into cells as long as the gap, so purchases of one card in one cell always share a burst
and only neighbouring cells can continue each other. The stream therefore keeps one small
summary per card and cell, however many purchases that holds, and no task ever sees all
purchases of a busy card.

Which lsns were counted, and the summaries, are the stream's own state: it survives restarts,
and nothing is too late to count. A large feed should keep that state in RocksDB
(``spark.sql.streaming.stateStore.providerClass``). Each micro-batch writes under ``folder``:

* ``cells/batch_id=<id>``: the summaries it changed, by period of ``PERIOD`` cells;
* ``alerts/batch_id=<id>``: the alerts that are new or changed, and those that a longer burst
  replaces. Only the periods that changed bursts reach are read for it.

A replayed batch rewrites its two folders with the same rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.prior_activity import AMOUNT, micros

GAP = timedelta(minutes=30)
LEAST = 3
#: Cells for each stored period: a day at the usual gap.
PERIOD = 48
#: Files for each period and batch at most.
SPREAD = 4

_CELLS = f"id_cartao long, cell long, first timestamp_ntz, last timestamp_ntz, purchases long, total {AMOUNT}, batch_id long, period long"
_ALERTS = f"id_cartao long, started timestamp_ntz, ended timestamp_ntz, purchases long, total {AMOUNT}, batch_id long"


def _width(gap: timedelta) -> int:
    return max(gap // timedelta(microseconds=1), 1)


def _period(cell: Column) -> Column:
    return F.floor(cell / PERIOD)


def purchase_cells(feed: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One summary for each card and cell of time; each lsn counts once.

    Purchases are inserts with a positive amount, a card and a time.
    """
    bought = feed.where("op = 'I' and vlr_transacao > 0 and id_cartao is not null and data_movimento is not null")
    at, width = micros(F.col("data_movimento")), F.lit(_width(gap))
    cell = F.call_function("div", at - F.pmod(at, width), width).alias("cell")
    return bought.dropDuplicates(["lsn"]).groupBy("id_cartao", cell).agg(
        F.min("data_movimento").alias("first"),
        F.max("data_movimento").alias("last"),
        F.count(F.lit(1)).alias("purchases"),
        F.sum("vlr_transacao").cast(AMOUNT).alias("total"),
    )


def bursts(cells: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """The bursts that the cells' purchases form, single purchases included."""
    by_card = Window.partitionBy("id_cartao").orderBy("cell")
    apart = micros(F.col("first")) - micros(F.lag("last").over(by_card)) > gap // timedelta(microseconds=1)
    begins = cells.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("long"))
    return begins.withColumn("burst", F.sum("begins").over(by_card)).groupBy("id_cartao", "burst").agg(
        F.min("first").alias("started"),
        F.max("last").alias("ended"),
        F.sum("purchases").alias("purchases"),
        F.sum("total").cast(AMOUNT).alias("total"),
        F.min("cell").alias("first_cell"),
        F.max("cell").alias("last_cell"),
    ).drop("burst")


def _newest(cells: DataFrame) -> DataFrame:
    """The last summary of each cell. Purchases are only ever added, so it is the one with the most."""
    newest = F.max_by(F.struct("first", "last", "purchases", "total"), "purchases").alias("newest")
    return cells.groupBy("id_cartao", "cell").agg(newest).select("id_cartao", "cell", "newest.*")


def _changed_bursts(cells: DataFrame, batch_id: int, gap: timedelta) -> DataFrame:
    """The bursts that a batch made, changed (``after``) or absorbed (no ``after``), each by its card and start."""
    part = lambda rows, name: bursts(_newest(rows), gap).select("id_cartao", "started", F.struct("ended", "purchases", "total", "first_cell", "last_cell").alias(name))
    before, after = part(cells.where(F.col("batch_id") < batch_id), "before"), part(cells, "after")
    return before.join(after, ["id_cartao", "started"], "full").where(~F.col("before").eqNullSafe(F.col("after")))


def alert_stream(feed: DataFrame, folder: str, gap: timedelta = GAP, least: int = LEAST, available_now: bool = True) -> StreamingQuery:
    """Publish an alert for each burst of ``least`` purchases or more, and replace it when its burst changes.

    ``folder`` also holds the stream's checkpoint. A stream that is started again there must
    keep ``gap`` and ``least``.
    """

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark, log = changed.sparkSession, f"{folder}/cells"
        dealt = changed.withColumn("period", _period(F.col("cell"))).repartition("period", F.pmod(F.hash("id_cartao"), F.lit(SPREAD)))
        dealt.write.mode("overwrite").partitionBy("period").parquet(f"{log}/batch_id={batch_id}")
        cells = spark.read.schema(_CELLS).parquet(log).where(F.col("batch_id") <= batch_id)
        # As many as the periods of time in this batch, whatever its number of rows.
        touched = [r.period for r in cells.where(F.col("batch_id") == batch_id).select("period").distinct().collect()]
        reach = 1
        while True:
            near = sorted({p + d for p in touched for d in range(-reach, reach + 1)})
            found = _changed_bursts(cells.where(F.col("period").isin(near)), batch_id, gap).persist()
            ends = [_period(F.col(f"{side}.{cell}") + step) for side in ("before", "after") for cell, step in (("first_cell", -1), ("last_cell", 1))]
            # A burst that may go on in a period not read yet needs a wider look.
            if not touched or found.where(~F.forall(F.array_compact(F.array(*ends)), lambda p: p.isin(near))).isEmpty():
                break
            found.unpersist()
            reach *= 2
        size = lambda side: F.coalesce(F.col(f"{side}.purchases"), F.lit(0))
        alerts = found.where((size("before") >= least) | (size("after") >= least))
        alerts.select("id_cartao", "started", "after.ended", "after.purchases", "after.total").write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")
        found.unpersist()

    writer = purchase_cells(feed, gap).writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{folder}/checkpoint")
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that hold now: the last word on each card and start, unless a longer burst has replaced it."""
    last = F.max_by(F.struct("ended", "purchases", "total"), "batch_id").alias("last")
    published = spark.read.schema(_ALERTS).parquet(f"{folder}/alerts")
    return published.groupBy("id_cartao", "started").agg(last).select("id_cartao", "started", "last.*").where("purchases is not null")
