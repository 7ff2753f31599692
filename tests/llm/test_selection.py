"""Vector search against brute force, URL verdicts by hand, and mixing to targets."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing, topk, url_trust


def test_top_k(spark, monkeypatch):
    pick = np.random.default_rng(0)
    vectors = np.concatenate([pick.integers(-40, 40, (300, 12)), np.tile(pick.integers(-9, 9, 12), (60, 1))]) / 64
    rows = [(i * 3, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5010, [float("nan")] * 12), (5020, [1.0, None]), (5030, [])]
    table = spark.createDataFrame(rows, "id long, raw array<double>").select("id", topk.whole_numbers(F.col("raw")).alias("vector"))
    whole, ids, expected = np.floor(vectors * 64).astype(int), np.arange(360) * 3, set()
    for i in ids[ids % 20 == 0]:
        scores = whole @ whole[i // 3]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
        expected |= {(int(i), n + 1, int(ids[j]), int(scores[j])) for n, j in enumerate(best)}
    for block in (8_192, 50):
        monkeypatch.setattr(topk, "CANDIDATE_BLOCK", block)
        monkeypatch.setattr(topk, "QUERY_BLOCK", block // 5)
        assert set(map(tuple, topk.top_k(table.where("id % 20 = 0"), table).collect())) == expected
    assert topk.top_k(table.limit(0), table).count() == 0


def test_repeated_queries_have_all_their_neighbours(spark):
    vectors = [(20, [3, 1])] * 2 + [(20, [-3, 1])] + [(i, [i, 1]) for i in range(1, 9)] + [(5, [5, 1])]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    found = [tuple(r) for r in topk.top_k(table.where("id = 20"), table, 3).collect()]
    assert sorted(found) == sorted([(20, 1, 8, 25), (20, 2, 7, 22), (20, 3, 6, 19), (20, 1, 1, -2), (20, 2, 2, -5), (20, 3, 3, -8)])


def test_scores_beyond_exact_floats(spark):
    vectors = [(i, [(1 << 29) + i, (1 << 29) - i * i]) for i in range(40)]
    table = spark.createDataFrame(vectors, "id long, vector array<long>")
    (first,) = [r for r in topk.top_k(table.where("id = 0"), table, 1).collect()]
    assert (first.id, first.score) == (1, (1 << 29) * ((1 << 29) + 1) + (1 << 29) * ((1 << 29) - 1))


def test_distrust_follows_long_chains(spark):
    """Made-up hosts, each linking to the next; the last one is blocked."""
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(14)] + [(14, "http://h14.net/bad/", "")] * 2 + [(99, "http://apart.net/" + "x" * 9000, "")]
    df = spark.createDataFrame([(*p, "clash", "clash") for p in pages], "page_id long, url string, html string, host string, trust string")
    rules = spark.createDataFrame([("h14.net", "/bad/", "block")], "host string, path string, verdict string")
    found = [(r.id, r.verdict) for r in url_trust.judge(df, rules).collect()]
    assert sorted(found) == [(i, "block") for i in range(14)] + [(14, "block")] * 2 + [(99, "allow")]


def test_url_verdicts(spark):
    link = '<a href="http://{}/x">'
    pages = [
        (1, "https://A.good.org/p?q=1", link.format("friend.net")),
        (2, "http://friend.net", None),
        (3, "http://bad.com/de/1", ""),
        (4, "http://farm.net/z#t", link.format("bad.com")),
        (5, None, None),
        (6, "no url", "x"),
        (7, "http://bad.com/fr/2", ""),
        (8, "http://a.good.org/es/1", ""),
    ]
    rules = [("org", "/", "allow"), ("good.org", "/es/", "block"), ("com", "/", "block"), ("com", "/fr/", "allow")]
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge(df, rules).collect()}
    assert found == {
        1: ("a.good.org", "/p", "org/", "allow"),
        2: ("friend.net", "", None, "allow"),
        3: ("bad.com", "/de/1", "com/", "block"),
        4: ("farm.net", "/z", None, "block"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("bad.com", "/fr/2", "com/fr/", "allow"),
        8: ("a.good.org", "/es/1", "good.org/es/", "block"),
    }
    assert url_trust.judge(df.limit(0), rules).count() == 0


def test_mix_meets_reachable_targets(spark):
    pick = random.Random(0)
    rows = [(i, "word " * pick.randint(1, 30), pick.choice(["big", "big", "big", "small"]), pick.choice(["en", "en", "fr", None]), "clash") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, text string, source string, lang string, kept string")
    want = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, target double")
    found = mixing.mix(docs, {"source": want}, keep=0.4)
    assert found.count() == 4001
    for share in (F.col("probability"), F.col("kept").cast("int")):
        tokens = dict(found.where("source <> '(none)'").groupBy("source").agg(F.sum(F.col("tokens") * share)).collect())
        assert tokens["big"] == pytest.approx(tokens["small"], rel=0.1)
    assert found.select("row.*").columns == docs.columns
    assert mixing.mix(docs.limit(0)).count() == 0
