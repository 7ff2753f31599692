"""The Merkle manifest against a plain build of the same trees. All rows are made up."""

import hashlib
import random
import zlib
from itertools import groupby

from support import assert_same_multiset, rows

from ledgerline.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, path string, digest string, leaf string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes):
    """The root over ``nodes``, and for each the siblings on both sides, level by level."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, place):
            run = nodes[i // 16 * 16 : i // 16 * 16 + 16]
            path.append((run[: i % 16], run[i % 16 + 1 :]))
        place = [i // 16 for i in place]
        nodes = [H(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return (nodes or [None])[0], paths


def plain_manifest(docs):
    key = lambda d: (d[3] is not None, (d[3] or "").encode())
    low = lambda i: -(2**63) if i is None else i
    trees = []
    for _, group in groupby(sorted(docs, key=key), key):
        group = sorted(((low(d[0]), leaf(d[0], d[3], d[2], d[4], d[1]), d) for d in group), key=lambda x: x[:2])
        trees.append((group, *climb([digest for _, digest, _ in group])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    for (group, subroot, paths), top in zip(trees, tops):
        for (_, digest, (i, text, lang, source, n_chars, *_)), path in zip(group, paths):
            if i is not None and zlib.crc32(str(i).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(i, source, lang, n_chars, text)
            for left, right in path + top:
                folded = H(*left, folded, *right)
            yield i, digest, subroot, root, H(*(h for left, right in path + top for h in left + right)), folded, folded == root


def made_up(n, seed=0):
    pick = random.Random(seed)
    ids = pick.sample(range(-2000, 2000), n - 4) + [2**63 - 1, -(2**63), 2**40, -(2**40)]
    source = lambda: pick.choice(["web"] * 8 + ["books", "é", "", None])
    return [(i, pick.choice(["Some Text", "plain", "", None, "É " * 40]), pick.choice(["en", None]), source(), pick.choice([3, None]), "clash", "clash", "clash") for i in ids]


def manifest(spark, tmp_path, docs):
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    return rows(queries.document_manifest(spark, str(tmp_path)))


def test_manifest_of_several_groups(spark, tmp_path):
    docs = made_up(700) + [(5_000, "alone", "en", "single", 5, "", "", "")]
    found = manifest(spark, tmp_path, docs)
    assert_same_multiset(found, list(plain_manifest(docs)))
    assert {r[-1] for r in found} == {True, False}


def test_repeated_and_missing_ids(spark, tmp_path):
    docs = made_up(60)
    docs += docs[:20] * 2 + [(None, f"text {i % 30}", "en", "web", i % 3, "", "", "") for i in range(90)] + [(docs[0][0], f"other {i}", "en", "web", 1, "", "", "") for i in range(40)]
    assert_same_multiset(manifest(spark, tmp_path, docs), list(plain_manifest(docs)))


def test_one_row_and_none(spark, tmp_path):
    one = [(7, "x", None, None, None, "", "", "")]
    ((_, digest, subroot, root, _, _, verified),) = manifest(spark, tmp_path / "one", one)
    assert digest == subroot == root == leaf(7, None, None, None, "x") and verified
    assert manifest(spark, tmp_path / "none", []) == []
