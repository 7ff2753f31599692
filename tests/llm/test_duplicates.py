"""Exact and near duplicates and repeated passages, against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from ledgerline.llm import exact_dedup, fuse_filter, passages, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, digest string"


def made_up_docs(seed=1):
    """Texts of few words, so that passages recur, with copies, edits, nulls and blanks."""
    pick = random.Random(seed)
    texts = [" ".join(pick.choice("ab cd Ef gh é".split()) + str(pick.randint(0, 6)) for _ in range(pick.randint(0, 60))) for _ in range(40)]
    texts += texts[:10] + [t + " end" for t in texts[:10]] + [texts[3] + "\n" + texts[4], None, "", "  \t", "word", "x" * 5000, "again " * 300]
    return [(i * 7 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]


def test_fuse_filter_has_no_false_negative():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**63, 40_000).astype(np.uint64))
    for n in (0, 1, 2, 3, 50, 20_000):
        built = fuse_filter.build(keys[:n])
        assert fuse_filter.might_contain(built, keys[:n]).all()
    assert fuse_filter.might_contain(built, keys[20_000:]).mean() < 0.01


def test_exact_duplicates(spark):
    docs = made_up_docs()
    groups = defaultdict(list)
    for i, text, *_ in docs:
        groups[text or ""].append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).digest()) for t, ids in groups.items() for i in ids}
    df = spark.createDataFrame(docs, SCHEMA)
    assert {(*r[:4], bytes(r[4])) for r in exact_dedup.duplicates(*exact_dedup.split_in_two(df)).collect()} == expected
    assert exact_dedup.duplicates(*exact_dedup.split_in_two(df.limit(0))).count() == 0
    repeated = spark.createDataFrame([(5, "same", "", ""), (5, "same", "", ""), (None, "same", "", "")], SCHEMA)
    found = exact_dedup.duplicates(*exact_dedup.split_in_two(repeated)).collect()
    assert sorted((r.keep_id, r.group_size, r.kept) for r in found) == [(5, 3, False), (5, 3, True), (5, 3, True)]


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_groups(values, bits):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_near_duplicates(spark):
    docs = sorted(made_up_docs(), key=lambda d: d[0])
    prints = [plain_fingerprint(text) for _, text, *_ in docs]
    groups = plain_groups(prints, 2)
    expected = {(d[0], p, docs[g][0]) for d, p, g in zip(docs, prints, groups)}
    df = spark.createDataFrame(docs, SCHEMA)
    assert {(r[0], r[1] % 2**64, r[2]) for r in simhash.near_duplicates(df).collect()} == expected
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_close_fingerprints_meet_across_shards():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2**63, 60).astype(np.uint64)
    flips = [base ^ (np.uint64(1) << pick.integers(0, 64, 60).astype(np.uint64)) for _ in range(6)]
    points = np.unique(np.concatenate([base, *flips]))
    expected = plain_groups([int(p) for p in points], 2)
    place, shard, home = simhash.ShardTree(points, 4).deal(points, 2)
    assert len(set(shard)) > 4
    links = simhash._Links(points)
    for s in set(shard):
        own, visiting = place[(shard == s) & home], place[(shard == s) & ~home]
        links.within(own, 2)
        links.between(visiting, own, 2)
    assert [links.top(i) for i in range(len(points))] == expected


def test_repeated_passages(spark, monkeypatch):
    docs = made_up_docs(2)
    words = {i: WORD.findall(text or "") for i, text, *_ in docs}
    for window in (3, 13):
        first = {}
        for i in sorted(words):
            for at in range(len(words[i]) - window + 1):
                first.setdefault(tuple(words[i][at : at + window]), i)
        expected = set()
        for i, w in words.items():
            gone = [any(first[tuple(w[at : at + window])] < i for at in range(max(0, k - window + 1), min(k, len(w) - window) + 1)) for k in range(len(w))]
            expected.add((i, len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g)))
        df = spark.createDataFrame(docs, SCHEMA)
        for rows in (2_048, 9):
            monkeypatch.setattr(passages, "BLOCK_ROWS", rows)
            assert set(map(tuple, passages.drop_repeated_passages(df, window=window).collect())) == expected
    assert passages.drop_repeated_passages(df.limit(0)).count() == 0


def test_repeated_passages_of_rows_without_id(spark, monkeypatch):
    """Rows without an id lose what rows with one have, and nothing to each other."""
    monkeypatch.setattr(passages, "BLOCK_ROWS", 4)
    words = lambda name, n=6: " ".join(f"{name}{k}" for k in range(n))
    named = [(i, words(f"n{i}x")) for i in range(10)] + [((1 << 63) - 1 - i, words(f"l{i}x")) for i in range(6)]
    without = [(None, f"{words(f'n{i % 10}x')} {words(f'own{i}x')}") for i in range(30)] + [(None, words("shared") + f" end{i}") for i in range(10)]
    without += [(None, words("copy"))] * 20 + [(None, None)] * 3
    kept = [(None, words(f"own{i}x")) for i in range(30)] + [(None, t or "") for _, t in without[30:]]
    df = spark.createDataFrame(named + without, "doc_id long, text string")
    found = [(r.id, r.kept) for r in passages.drop_repeated_passages(df, window=3).collect()]
    assert sorted(found, key=str) == sorted(named + kept, key=str)
