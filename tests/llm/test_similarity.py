"""Shingle overlap and clustering against brute force. All texts and vectors are made up."""

import hashlib
import math
import random
import re
from itertools import combinations

import numpy as np
from support import assert_same_multiset, rows

from ledgerline.llm import clusters, jaccard, queries

SCHEMA = "doc_id long, text string, size string, set_id string, parts string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(docs):
    sets = [shingle_set(text) for _, text, *_ in docs]
    group = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]) and group[i] != group[j]:
            group = [group[i] if g == group[j] else g for g in group]
    first = lambda g: min((d[0] for d, other in zip(docs, group) if other == g and d[0] is not None), default=None)
    return [(d[0], len(s), first(g) if s else d[0]) for d, s, g in zip(docs, sets, group)]


def made_up_docs(seed=0):
    """Texts with edits that leave about nine tenths of the shingles, so that many pairs lie near the border."""
    pick = random.Random(seed)
    word = lambda: f"{pick.choice('abcdefgh')}{pick.randint(0, 400)}"
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  words", "x" * 3000]
    for size in [5, 12, 13, 20, 31, 33, 60, 64, 100, 150, 400] * 2:
        base = [word() for _ in range(size)]
        for edits in range(7):
            words = list(base)
            for _ in range(edits * size // 120 + (edits > 3)):
                words[pick.randrange(len(words))] = word()
            texts.append(" ".join(words[pick.randint(0, 2) :]))
    texts += texts[30:50]
    return [(i * 31 % 1009, t, "clash", "clash", "clash") for i, t in enumerate(texts)]


def test_similar_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_TOKENS", 100)
    monkeypatch.setattr(jaccard, "CROWD", 3)
    docs = made_up_docs()
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    expected = plain_components(docs)
    assert len({c for _, _, c in expected}) < len(docs) - 40
    assert_same_multiset(rows(queries.similar_document_groups(spark, str(tmp_path))), expected)


def test_similar_documents_odd_rows(spark):
    docs = made_up_docs(1)[:60]
    docs += docs[20:30] + [(None, d[1], "", "", "") for d in docs[25:35]] + [(None, "only here without an id", "", "", "")] * 2
    found = jaccard.similar_documents(spark.createDataFrame(docs, SCHEMA))
    assert_same_multiset(rows(found), plain_components(docs))
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_close_sets_share_a_part():
    rng, parts = np.random.default_rng(0), jaccard.Parts(90)
    for size in [9, 10, 11, 19, 20, 37, 100, 101, 999, 5000]:
        for _ in range(20):
            a = np.unique(rng.integers(0, 2**64, size, np.uint64))
            gone = rng.integers(0, size // 10 + 1)
            b = np.sort(np.concatenate([rng.permutation(a)[gone:], rng.integers(0, 2**64, max(0, (size - 10 * gone) // 10), np.uint64)]))
            common = len(np.intersect1d(a, b))
            if 100 * common >= 90 * (len(a) + len(b) - common) and gone + len(b) - common:
                assert np.intersect1d(parts.of(a), parts.of(b)).size


def plain_clusters(vectors, k=40, rounds=5):
    kept = [(i, tuple(math.floor(256 * float(x)) for x in v)) for i, v in vectors if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c))
    for _ in range(rounds):
        of = [nearest(v) for _, v in kept]
        for c in set(of):
            members = [v for (_, v), own in zip(kept, of) if own == c]
            centroids[c] = tuple(sum(x) // len(members) for x in zip(*members))
    found = [(i, nearest(v), distance(v, centroids[nearest(v)])) for i, v in kept]
    inertia = lambda c=None: sum(d for _, own, d in found if c in (None, own))
    return [(i, c, d, inertia(c), inertia(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in found]


def test_vector_clusters(spark, tmp_path):
    pick = random.Random(3)
    vectors = [(i, [pick.choice([-0.5, 0.25, 1.0]) + pick.gauss(0, 0.1) for _ in range(64)]) for i in range(160)]
    vectors += [(500 + i, vectors[i][1]) for i in range(20)] + [(600, [0.0] * 64), (601, [-3.0] * 64), (602, [2.5] * 64)]
    vectors += [(700, None), (701, []), (702, [1.0] * 63), (703, [None] + [1.0] * 63), (704, [float("nan")] * 64), (705, [float("inf")] * 64)]
    spark.createDataFrame([(*v, 1, "clash") for v in vectors], "vec_id long, embedding array<double>, cluster int, planes string").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert_same_multiset(rows(queries.vector_clusters(spark, str(tmp_path))), plain_clusters(vectors))


def test_few_or_repeated_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clusters.cluster(spark.createDataFrame([], schema)).count() == 0
    same = [(1, [0.5] * 64), (1, [0.5] * 64), (None, [0.5] * 64), (2, [-0.5] * 64), (3, [1e30] * 64)]
    found = rows(clusters.cluster(spark.createDataFrame(same, schema), k=3).drop("centroid"))
    assert sorted(r[2:5] for r in found) == [(0, 0, 0)] * 4 and len({r[1] for r in found}) == 2


def test_planes_keep_values_and_products():
    values = np.random.default_rng(1).integers(-(2**20), 2**20, (50, 64))
    packed = clusters.pack(values, 22)
    assert (clusters.unpack(packed) == values).all()
    assert (clusters.products(packed, packed) == values @ values.T).all()
