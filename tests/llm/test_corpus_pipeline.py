"""Every pipeline stage over small made-up documents with nulls, repeats and clashing column names."""

import random

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, found string, id string"


def docs(spark):
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    texts = [" ".join(words[(i * j + j * j) % 10] + str(i % 13) for j in range(2, 30)) for i in range(60)]
    rows = [(i, t, None if i % 9 == 0 else "en", "s" if i % 3 else None, len(t), "a", "b", "c") for i, t in enumerate(texts)]
    odd = [(100, None), (101, ""), (102, "12 34"), (103, texts[5]), (103, texts[5]), (None, "a text without id"), (104, "long " * 40_000)]
    return spark.createDataFrame([*rows, *((i, t, None, None, None, None, None, None) for i, t in odd)], SCHEMA)


def test_stages(spark, tmp_path):
    table = docs(spark)
    texts = []
    for i, (_, stage) in enumerate(pipeline.STAGES):
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{i}")
        before, table = table, spark.read.parquet(f"{tmp_path}/{i}")
        assert table.columns == before.columns + ["token_ids"] * (i == 4)
        texts.append([r.text for r in table.select("text").collect()])
    assert not {None, "", "12 34"} & set(texts[0]) and len(texts[0]) == 64
    assert sorted(texts[1]) == sorted(set(texts[0])) and set(texts[2]) <= set(texts[1])
    assert 0 < len(texts[3]) < len(texts[2]) and sorted(texts[4]) == sorted(texts[3])
    assert "a text without id" in texts[2]


def test_stages_of_an_empty_table(spark, tmp_path):
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs(spark).limit(0), str(tmp_path)).count() == 0


def test_near_copies_with_null_and_repeated_ids(spark, tmp_path):
    body = lambda name: " ".join(f"{name}{i}" for i in range(400))
    # One more blank or another case leaves the fingerprint as it is, but not the text.
    copies = lambda name: [body(name), body(name) + " ", body(name).upper(), " " + body(name)]
    rows = [(None, t) for t in copies("a") + copies("b")] + [(7, t) for t in copies("c")] + [(i, t) for i, t in zip((None, 9, 8, None), copies("d"))]
    rows += [(7, body("e")), (None, body("f"))]
    kept = pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path)).collect()
    assert sorted(((r.text.strip().lower()[0], r.doc_id) for r in kept), key=str) == [("a", None), ("b", None), ("c", 7), ("d", 8), ("e", 7), ("f", None)]


def test_languages_missing_wrong_and_unknown(spark, tmp_path):
    pick = random.Random(4)
    write = lambda lang: " ".join("".join(pick.choice({"aa": ["ba", "ko", "ti"], "bb": ["sch", "ün", "öt"]}[lang]) for _ in range(3)) for _ in range(60))
    right = [(i, write(lang), lang) for i, lang in enumerate(["aa", "bb"] * 100)]
    odd = [(1_000, write("aa"), None), (1_001, write("bb"), "aa"), (1_002, "½ ² 12", "aa"), (1_003, None, "aa")]
    docs = spark.createDataFrame(right + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in pipeline.identify_language(spark, docs, str(tmp_path)).collect()}
    assert found == {i: lang for i, _, lang in right} | {1_000: "aa", 1_001: "bb"}
    unlabelled = pipeline.identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), str(tmp_path))
    assert {(r.doc_id, r.lang) for r in unlabelled.collect()} == {(i, None) for i in found}
