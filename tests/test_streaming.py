"""Streaming the change feed: results equal the batch merge whatever the batches and restarts."""

from collections import Counter

import os
import shutil

import pytest
from support import rows

from ledgerline.plans import queries as q
from ledgerline.sources.tables import read_change_feed, read_source_tables
from ledgerline.spec import MOVIMENTO_CDC_SCHEMA
from ledgerline.streaming import cdc_stream


def _feed_chunks(spark, folder, n_chunks, reverse=False):
    """The feed rows in stored order, cut into ``n_chunks`` consecutive slices."""
    feed = [tuple(r) for r in read_change_feed(spark, folder).coalesce(1).collect()]
    if reverse:
        feed = feed[::-1]
    size = -(-len(feed) // n_chunks)
    return [feed[i : i + size] for i in range(0, len(feed), size)]


def _write_chunk(spark, chunk, path, scratch):
    """Write one slice as a single Parquet file at ``path`` (via Spark, so types stay exact)."""
    out = str(scratch / path.rsplit("/", 1)[1])
    spark.createDataFrame(chunk, MOVIMENTO_CDC_SCHEMA).coalesce(1).write.parquet(out)
    part = next(p for p in os.listdir(out) if p.startswith("part-"))
    shutil.copy(os.path.join(out, part), path)


def test_insert_stream_survives_restarts(spark, sf0001, tmp_path):
    chunks = _feed_chunks(spark, sf0001, 5)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    tables = read_source_tables(spark, sf0001)
    for start, stop in [(0, 3), (3, 5)]:
        for i in range(start, stop):
            _write_chunk(spark, chunks[i], str(incoming / f"chunk-{i:03d}.parquet"), tmp_path)
        feed = cdc_stream.read_feed_stream(spark, str(incoming), max_files_per_trigger=2)
        cdc_stream.insert_stream(feed, tables, sink, checkpoint)
    got = rows(cdc_stream.appended_rows(spark, sink))
    assert len({r[0] for r in got}) == len(got)
    expected = rows(q.cdc_stream_flatten(spark, sf0001, str(tmp_path / "whole")))
    assert Counter(got) == Counter(expected)


def test_cards_added_while_the_stream_runs(spark, sf0001, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for i, chunk in enumerate(_feed_chunks(spark, sf0001, 2)):
        _write_chunk(spark, chunk, str(incoming / f"chunk-{i}.parquet"), tmp_path)
    tables, reads = read_source_tables(spark, sf0001), []

    def read():
        reads.append(1)
        return tables if len(reads) > 1 else {**tables, "cartao": tables["cartao"].limit(0)}

    feed = cdc_stream.read_feed_stream(spark, str(incoming), max_files_per_trigger=1)
    cdc_stream.insert_stream(feed, read, str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    assert len(reads) > 1
    got = rows(cdc_stream.appended_rows(spark, str(tmp_path / "sink")))
    assert Counter(got) == Counter(rows(q.cdc_stream_flatten(spark, sf0001, str(tmp_path / "whole"))))
