"""Turn raw documents into token ids for training, in stages that each write their result.

``STAGES`` lists the stages in order. Each is a function of ``(spark, docs, folder)``;
its result is written as Parquet and read again as the next stage's documents. All but
the last keep the columns of the documents and drop rows:

1. texts without a letter, which have no language (missing and surely wrong languages are set);
2. all but one of each group of equal texts;
3. all but one of each group of near duplicates;
4. rows beyond the target weights of sources, languages and topics.

The last adds the token ids of every document as ``token_ids``. Rows that share a
``doc_id`` and a text are one document; rows with a null ``doc_id`` are told apart by text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, exact_dedup, language, mixing, simhash
from ledgerline.llm.sizes import if_small
from ledgerline.session import new_work_path


#: Score from which a predicted language replaces a given one.
SURE_SCORE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language, and set ``lang`` to the predicted one where it is missing.

    A given ``lang`` gives way to another prediction whose score is at least ``SURE_SCORE``.
    """
    row = F.struct(*docs.columns).alias("row")
    model = language.train(docs)
    found = docs.select(row, language.language_column(model, F.col("text")).alias("found"))
    known = F.col("found.lang") != language.UNKNOWN
    filled = F.when(known & (F.col("row.lang").isNull() | (F.col("found.score") >= SURE_SCORE)), F.col("found.lang")).otherwise(F.col("row.lang"))
    # Without any labelled text no language is known, and only texts without a letter are dropped.
    kept = found.where(known if model.languages else F.col("row.text").rlike(r"\p{L}"))
    return kept.select(*(filled.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the row with the largest ``doc_id``."""
    kept = exact_dedup.duplicates(*exact_dedup.split_in_two(docs)).where("kept")
    rows = _only(docs, kept.select("id", "digest"), exact_dedup.text_digest(F.col("text")))
    repeated = kept.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest").checkpoint()
    if repeated.isEmpty():
        return rows
    # Rows that repeat both id and text are all marked as kept; one of them stays.
    repeated = if_small(repeated)
    same = exact_dedup.text_digest(rows["text"]) == repeated["digest"]
    return rows.join(repeated, same, "left_anti").unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by close SimHash fingerprints, keep the one with the smallest ``doc_id``.

    A null ``doc_id`` counts as larger than any other; among equal ones the text's digest decides.
    """
    digest = exact_dedup.text_digest(F.col("text"))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), digest.alias("digest"))
    found = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    return _only(docs, found.where("id <=> component_id").select("id.id", "id.digest"), digest)


def _only(docs: DataFrame, kept: DataFrame, digest: Column) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` by id and digest."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("row_id"), digest.alias("row_digest"))
    same = F.col("row_id").eqNullSafe(kept["id"]) & (F.col("row_digest") == kept["digest"])
    return rows.join(kept, same, "left_semi").select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample the documents to the target weights of sources, languages and topics."""
    return mixing.mix(docs).where("kept").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the BPE token ids of their texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, bpe.PrefixEncoder(bpe.read_ranks(spark, path)))


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_targets),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every stage over ``documents`` in ``folder``; the last stage's result, read from where it was written."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        path = new_work_path(spark, f"corpus/{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
