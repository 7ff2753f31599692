"""BPE encoding equals the tiktoken library's, and appends and edits equal encoding anew."""

import os
import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import bpe

PARTS = ["a", "the", "th", "er", "é", "ß", " ", "  ", "\n", "=", "==", "aaa", "0", "12", "ing", "日本", "🙂", "'s", "\t"]


@pytest.fixture(scope="module")
def encoder(spark):
    return bpe.PrefixEncoder(bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


def test_documents_encode_like_tiktoken_and_decode_back(spark, encoder, monkeypatch):
    pick = random.Random(0)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 40))) for _ in range(500)] + ["", None, "y" * 3000, "word " * 2000]
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    monkeypatch.setattr(bpe, "SLICE_CHARS", 500)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = bpe.encode_documents(docs, encoder).withColumn("back", bpe.decode_column(encoder, F.col("token_ids"))).collect()
    for row in rows:
        assert row.token_ids == known.encode_ordinary(row.text or "")
        assert bytes(row.back) == (row.text or "").encode()
    assert bpe.encode_documents(docs.limit(0), encoder).count() == 0


def test_slices_never_cut_a_piece():
    text = " ".join(["one  two", "three\n four"] * 60_000)
    whole = regex.findall(bpe.PATTERN, text)
    assert [p for part in bpe._parts(text) for p in regex.findall(bpe.PATTERN, part)] == whole


def test_appends_and_edits_equal_encoding_anew(encoder):
    pick = random.Random(5)
    for _ in range(300):
        data = "".join(pick.choice(PARTS) for _ in range(pick.randint(1, 60))).encode()
        cut = pick.randint(0, len(data))
        table = encoder.table(data)
        assert encoder.extend(data, encoder.table(data[:cut])) == table
        start = pick.randint(0, len(data))
        stop = pick.randint(start, len(data))
        edited, changed = encoder.edit(data, table, start, stop, pick.choice(PARTS).encode())
        assert changed == encoder.table(edited)
