"""Language and quality classifiers on held-out made-up texts; secret scans against plain expressions."""

import random
import re
import zlib

from pyspark.sql import functions as F

from ledgerline.llm import language, quality, secret_scan
from ledgerline.llm.held_out import held_out

SYLLABLES = {"aa": "ba ko ti ru".split(), "bb": "sch ün öt ach".split(), "cc": "éa que oi ñe".split()}


def made_up_texts():
    pick = random.Random(0)
    for i in range(400):
        lang = pick.choice(list(SYLLABLES))
        words = ["".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(pick.randint(3, 60))]
        good = i % 3 > 0
        yield i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, int(good)


def test_languages(spark):
    rows = [(i, t, lang) for i, t, lang, _ in made_up_texts()] + [(900, None, "aa"), (901, "12 !", "aa"), (902, "bakoti " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs)
    found = docs.select("*", held_out("doc_id").alias("test"), language.language_column(model, F.col("text")).alias("found")).collect()
    by_id = {r.doc_id: r.found for r in found}
    assert tuple(by_id[900]) == tuple(by_id[901]) == ("und", 0.0) and by_id[902].lang == "aa"
    tested = [r for r in found if r.test and r.doc_id < 900]
    assert len(tested) > 40 and sum(r.lang == r.found.lang for r in tested) >= 0.97 * len(tested)
    # Rows without ids, or that all share one, teach as much.
    for same in (F.lit(None).cast("long"), F.lit(7).cast("long")):
        model = language.train(docs.where(~held_out("doc_id")).withColumn("doc_id", same))
        guess = {r.doc_id: r.lang for r in docs.select("doc_id", language.language_column(model, F.col("text"))["lang"].alias("lang")).collect()}
        assert sum(r.lang == guess[r.doc_id] for r in tested) >= 0.97 * len(tested)
    nothing = language.train(docs.where("lang is null"))
    assert docs.limit(5).select(language.language_column(nothing, F.col("text"))["lang"]).distinct().collect()[0][0] == "und"


def test_languages_of_long_texts_in_a_large_script():
    """Made-up languages share 3,000 characters and differ in how often they use each."""
    pick = random.Random(3)
    script = [chr(0x4E00 + i) for i in range(3_000)]
    weights = {lang: [1 / (1 + i) for i in pick.sample(range(3_000), 3_000)] for lang in ("aa", "bb", "cc")}
    write = lambda lang, size: "".join(pick.choices(script, weights[lang], k=size))
    labels = ["aa", "bb", "cc"] * 60
    # Some of the texts to learn from are long as well.
    rows = [zlib.compress(language.profile(write(lang, 60_000 if i % 10 == 0 else 600)).tobytes()) for i, lang in enumerate(labels)]
    model = language.KernelClassifier.learn(rows, labels)
    for size in (600, 50_000, 400_000):
        assert model.predict([write(lang, size) for lang in ("aa", "bb", "cc") * 3])[0] == ["aa", "bb", "cc"] * 3
    # A long stretch without letters does not drown the rest.
    assert model.predict(["1 2 " * 100_000 + write("bb", 600)])[0] == ["bb"]


def test_quality(spark):
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, t, None if i % 5 == 0 else len(t)) for i, t, *_ in texts] + [(900, None, None), (901, "", -1)], "doc_id long, text string, n_chars long")
    labels = spark.createDataFrame([(i, good) for i, _, _, good in texts] + [(900, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scored = docs.select("doc_id", held_out("doc_id").alias("test"), quality.quality_column(model, F.col("text"), F.col("n_chars")).alias("score")).join(labels, "doc_id", "left").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    tested = [r for r in scored if r.test and r.quality is not None]
    assert len(tested) > 40 and sum((r.score >= 0.3) == bool(r.quality) for r in tested) >= 0.97 * len(tested)


def test_secrets():
    """All credentials here are made up."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    plain = [(assign, 2, 6), (re.compile("AKIA[A-Z0-9]+"), 0, 20), (re.compile("[0-9a-f]+"), 0, 24)]
    plain += [(re.compile("-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 0), (re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40)]
    plain += [(re.compile("gh[opsur]_[A-Za-z0-9]+"), 0, 40), (re.compile("xox[abprs]-[A-Za-z0-9-]+"), 0, 20)]
    pick = random.Random(2)
    bits = ["password", "PassWd", "api_key", "apikey", "token", "secret", " ", "  ", "=", ":", '"', "'", "é", "\n", ",", "abc", "Zz9/+", "AKIA", "AKIAB2", "0123456789abcdef", "deadbeef", "x"]
    bits += ["-----BEGIN ", "RSA ", "PRIVATE KEY-----", "eyJ", "eyJhbGciOi", ".", "-", "ghp_", "gho_" + "Ab1" * 13, "xoxb-", "xoxa-12345-abcdef-XYZ"]
    texts = ["".join(pick.choice(bits) for _ in range(pick.randint(0, 40))) for _ in range(6000)] + ["x" * 5000 + " token=abcdefg, " + "a1" * 3000]
    scanner = secret_scan.Scanner()
    kinds = set()
    for text, found in zip(texts, secret_scan.find(scanner, [t.encode() for t in texts])):
        expected = [(m.start(), m.end(), i) for i, (rule, group, least) in enumerate(plain) for m in rule.finditer(text) if len(m[group]) >= least]
        assert found == sorted(expected, key=lambda s: (s[0], s[2])), text
        kinds |= {s[2] for s in found}
    assert len(kinds) == len(plain)


def test_secrets_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 0), (2, "", "a", 0), (3, "-----BEGIN RSA PRIVATE KEY-----", "a", 0)], "doc_id long, text string, kind string, start int")
    assert docs.limit(0).select(secret_scan.secrets_column(secret_scan.Scanner(), F.col("text"))).count() == 0
    rows = docs.select(secret_scan.secrets_column(secret_scan.Scanner(), F.col("text")).alias("s")).collect()
    assert [[tuple(s) for s in r.s] for r in rows] == [[], [], [("private_key", 0, 31)]]
