"""The transaction change feed as a stream: keep the table current, publish new flat rows.

Both jobs read the feed with Structured Streaming from files (any batch size,
``maxFilesPerTrigger``) and write through ``foreachBatch``. Every micro-batch
writes into a folder named after the stream (an id kept in its checkpoint) and
its batch id, with overwrite. A stream with a new checkpoint therefore never
writes over an older one's batches, and Spark replays
an uncommitted batch with the same id and the same input after a restart. So a
stop or crash at any point, between or during batches, neither loses nor
repeats output: the replay rewrites the same folder.

``upsert_stream`` keeps the transaction table current as a merge-on-read table:
each batch appends its distinct changes to a change log, and reading the table
applies the log to the base extract (per id the highest lsn wins). A change
older than one already applied to its id, or delivered twice, therefore changes
nothing, whatever the batch boundaries or arrival order. ``compact`` folds the
log into one row per id (deletes kept as tombstones, lsns kept), so reads apply
only the folded state and the batches that came after it.

``insert_stream`` takes the inserts, each lsn once (those that other batches have
written are left out), joins them to the card view (cards, their accounts and
holders) exactly as the batch flatten does, and appends the flat rows. The card view
is built and checkpointed before the stream starts, and again when a batch has cards
that it lacks, if the caller says how to read the tables anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.cdc import TABLE_COLUMNS, VALID_OPS, latest_changes, merge_changes
from ledgerline.operators.flatten import dimension_view, flatten_batch, without_dimension
from ledgerline.session import HadoopFS, ensure_checkpoint_dir
from ledgerline.spec import FLAT_COLUMNS, MOVIMENTO_CDC_SCHEMA


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a folder or a glob of Parquet files) as a stream, in file order."""
    reader = spark.readStream.schema(MOVIMENTO_CDC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(stream_writer, available_now: bool) -> StreamingQuery:
    """Start the stream; with ``available_now`` process what is there and wait for it."""
    query = stream_writer.trigger(availableNow=True).start() if available_now else stream_writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _batch_folder(spark: SparkSession, batch_id: int) -> str:
    """``stream=<id>/batch_id=<id>`` for the batch that is being written."""
    return f"stream={spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/batch_id={batch_id}"


def upsert_stream(feed: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's distinct changes to ``<target>/changes/stream=<id>/batch_id=<id>``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where(F.col("op").isin(*VALID_OPS)).dropDuplicates(["lsn"])
        changes.write.mode("overwrite").parquet(f"{target}/changes/{_batch_folder(batch.sparkSession, batch_id)}")

    writer = feed.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# The change log as stored: the feed's columns plus the stream and batch that wrote them.
_LOG_SCHEMA = T.StructType([*MOVIMENTO_CDC_SCHEMA.fields, T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType())])


def _newest_state(fs: HadoopFS, target: str) -> int:
    """The number of the newest folded state; 0 if there is none."""
    folder = f"{target}/compacted"
    names = fs.list_names(folder) if fs.exists(folder) else []
    return max((int(n.split("=", 1)[1]) for n in names if n.startswith("state=")), default=0)


def _unfolded(spark: SparkSession, target: str, state: int) -> DataFrame | None:
    """The log batches that the folded state does not hold yet; None if there are none.

    Only batches whose write has ended count. They are listed here once, so a batch that
    arrives later is not part of the result, however late that is computed.
    """
    fs, log = HadoopFS(spark, target), f"{target}/changes"
    # One row for each stream that ever wrote the log, i.e. for each checkpoint folder.
    upto = {r.stream: r.upto for r in spark.read.parquet(f"{target}/compacted/state={state}/batches").collect()} if state else {}
    batches = []
    for stream in fs.list_names(log) if fs.exists(log) else []:
        after = upto.get(stream.removeprefix("stream="), -1)
        numbers = [int(n.removeprefix("batch_id=")) for n in fs.list_names(f"{log}/{stream}") if n.startswith("batch_id=")]
        batches += [f"{log}/{stream}/batch_id={n}" for n in numbers if n > after and fs.exists(f"{log}/{stream}/batch_id={n}/_SUCCESS")]
    return spark.read.schema(_LOG_SCHEMA).option("basePath", log).parquet(*batches) if batches else None


def _with_state(spark: SparkSession, target: str, state: int, log: DataFrame | None) -> DataFrame | None:
    """The compacted state (latest change per id) plus the log batches after it."""
    cols = MOVIMENTO_CDC_SCHEMA.fieldNames()
    changes = None if log is None else log.select(*cols)
    if not state:
        return changes
    folded = spark.read.schema(MOVIMENTO_CDC_SCHEMA).parquet(f"{target}/compacted/state={state}/changes").select(*cols)
    return folded if changes is None else folded.unionByName(changes)


def current_table(spark: SparkSession, base: DataFrame, target: str) -> DataFrame:
    """The transaction table now: the base extract with the compacted state and later log batches applied."""
    state = _newest_state(HadoopFS(spark, target), target)
    changes = _with_state(spark, target, state, _unfolded(spark, target, state))
    if changes is None:
        return base.select(*TABLE_COLUMNS)
    return merge_changes(base, changes)


def compact(spark: SparkSession, target: str) -> int:
    """Fold the change log into one row per id (deletes kept as tombstones).

    The folded state keeps each id's deciding lsn, so a late change with a lower
    lsn still changes nothing, and the newest batch folded of each stream, so later
    batches of any stream still count. It is written to a staging folder and renamed
    into place, so readers see either the old or the new state; the log batches stay.
    The stream may write meanwhile: exactly the batches listed at the start are folded.
    Returns the number of the newest state, 0 if there is none.
    """
    fs = HadoopFS(spark, target)
    state = _newest_state(fs, target)
    log = _unfolded(spark, target, state)
    if log is None:
        return state
    staging, done = f"{target}/compacted/.staging-{uuid.uuid4().hex}", f"{target}/compacted/state={state + 1}"
    latest_changes(_with_state(spark, target, state, log)).select(*MOVIMENTO_CDC_SCHEMA.fieldNames()).write.parquet(f"{staging}/changes")
    # A file's folders name its stream and batch.
    listed = [path.rsplit("/", 3)[-3:-1] for path in log.inputFiles()]
    batches = spark.createDataFrame([(s.removeprefix("stream="), int(b.removeprefix("batch_id="))) for s, b in listed], "stream string, upto long")
    if state:
        batches = batches.unionByName(spark.read.parquet(f"{target}/compacted/state={state}/batches"))
    batches.groupBy("stream").agg(F.max("upto").alias("upto")).coalesce(1).write.parquet(f"{staging}/batches")
    if not fs.rename(staging, done):
        raise OSError("could not publish the compacted change state")
    return state + 1


#: The flat rows are stored by ranges of so many lsns.
LSN_RANGE = 1_000_000
_ROWS_SCHEMA = T.StructType(
    [T.StructField("lsn", T.LongType()), *(T.StructField(c, T.StringType()) for c in FLAT_COLUMNS)]
    + [T.StructField("stream", T.StringType()), T.StructField("batch_id", T.LongType()), T.StructField("lsn_range", T.LongType())]
)


Tables = dict[str, DataFrame]


def insert_stream(feed: DataFrame, tables: Tables | Callable[[], Tables], target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Flatten each new insert (each lsn once) and append its flat rows under ``<target>/rows``.

    ``tables``: the source tables, or for a stream that runs on while cards are added, a function
    that reads them; it is called again for a batch with unknown cards. An insert whose card is
    not there even then has no flat row.

    Each batch's inserts are first written to a staging folder, which cuts the
    lineage, so the join reads plain files and the micro-batch is computed once
    however many jobs the join needs.
    """
    inserts = feed.where(F.col("op") == "I")
    ensure_checkpoint_dir(feed.sparkSession)

    def card_view() -> tuple[DataFrame, int]:
        dims, rows = dimension_view(tables() if callable(tables) else tables)
        return dims.checkpoint(), rows

    # Cards joined to accounts and holders once; each batch joins only its own inserts to them.
    dims, dims_rows = card_view()

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal dims, dims_rows
        spark = batch.sparkSession
        folder = _batch_folder(spark, batch_id)
        staged, lsn_range = f"{target}/staged/{folder}", F.floor(F.col("lsn") / LSN_RANGE).alias("lsn_range")
        batch.dropDuplicates(["lsn"]).write.mode("overwrite").parquet(staged)
        new = spark.read.schema(MOVIMENTO_CDC_SCHEMA).parquet(staged)
        if HadoopFS(spark, target).exists(f"{target}/rows"):
            # Only the ranges that this batch has lsns in are read; a batch spans few of them.
            ranges = [r.lsn_range for r in new.select(lsn_range).distinct().collect()]
            written = spark.read.schema(_ROWS_SCHEMA).parquet(f"{target}/rows").where(F.col("lsn_range").isin(ranges))
            others = written.where(F.concat_ws("/", F.concat(F.lit("stream="), "stream"), F.concat(F.lit("batch_id="), "batch_id")) != folder)
            new = new.join(others.select("lsn"), "lsn", "left_anti")
        if callable(tables) and not without_dimension(new, dims).isEmpty():
            dims, dims_rows = card_view()
        rows = flatten_batch(new, dims, dims_rows, carry=(("lsn", "lsn"),))
        rows.select("*", lsn_range).write.mode("overwrite").partitionBy("lsn_range").parquet(f"{target}/rows/{folder}")

    writer = inserts.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every flat row the insert stream has appended so far."""
    return spark.read.schema(_ROWS_SCHEMA).parquet(f"{target}/rows").drop("stream", "batch_id", "lsn_range")
