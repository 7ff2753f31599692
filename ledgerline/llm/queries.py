"""The package's operators applied to whole tables, each a function of ``(spark, folder)``.

``folder`` holds one ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, clusters, exact_dedup, jaccard, language, merkle, mixing, passages, quality, secret_scan, simhash, topk, url_trust
from ledgerline.llm.held_out import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document to BPE tokens and decode them again; counts and digests of both.

    ``ranks_path``: a rank file, by default the multilingual one in ``TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoder = bpe.PrefixEncoder(bpe.read_ranks(spark, path))
    coded = _table(spark, folder, "documents").select("doc_id", bpe.encode_column(encoder, F.col("text")).alias("ids"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode_column(encoder, F.col("ids")), 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays. Half the table is the snapshot, half the new batch."""
    found = exact_dedup.duplicates(*exact_dedup.split_in_two(_table(spark, folder, "documents")))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its SimHash of 3-word shingles and its group within 2 bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = _table(spark, folder, "documents")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.language_column(language.train(docs), F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, folder: str, accept: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from the labels of those that are not held out."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_column(model, F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accept).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: counts by kind and where each lies."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secrets_column(secret_scan.Scanner(), F.col("text")).alias("spans"))
    kinds = ("assign", "access", "hex")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    of_kind = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 13-word passages that an earlier document has."""
    found = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product for each vector whose id is divisible by ``every``."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), topk.whole_numbers(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors.where(F.col("id") % every == 0), vectors, k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by ``URL_RULES`` and the trust in its host."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_trust.judge(_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its probability in the mix of sources, languages and topics, and whether it is kept."""
    found = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source", "lang"))
    return found.select("row.doc_id", *mixing.DIMENSIONS, "tokens", "probability", "kept")


def document_manifest(spark: SparkSession, folder: str, fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), check_every: int = 5) -> DataFrame:
    """Every document's leaf in the Merkle manifest, with its proof tried on the document, or on an altered one.

    For one in ``check_every`` documents, chosen by a checksum of the id, the proof is given a text whose
    letters A-Z are in lower case, and must refuse it if that changes the text.
    """
    digest = lambda text: merkle.row_digest(*(text if name == "text" else F.col(name) for name in fields))
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    chosen = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(check_every)) == 0, F.lit(False))
    read = _table(spark, folder, "documents").select(*fields, digest(F.col("text")).alias("leaf"))
    rows = read.select("doc_id", "source", "leaf", F.when(chosen, digest(lower)).otherwise(F.col("leaf")).alias("shown"))
    found = merkle.prove(rows, F.col("source"), F.col("doc_id"), F.col("leaf"))
    folded = found.select("row.doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"), merkle.fold(F.col("row.shown"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles."""
    return jaccard.similar_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, with a digest of the cluster's centroid."""
    found = clusters.cluster(_table(spark, folder, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))
