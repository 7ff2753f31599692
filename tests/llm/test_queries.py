"""The columns that the whole-table queries return, digests included, against plain Python over made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash

from ledgerline.llm import bpe, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"w{i}" for i in range(15))
#: All credentials here are made up.
TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Same words here, é 日本 🙂",
    "Same words here, é 日本 🙂",
    "same WORDS here, é 日本 🙂",
    f"start {PASSAGE} end",
    f"é  {PASSAGE}\nother end",
    f"{PASSAGE} {PASSAGE}",
    "é🙂 password: abcdef1, AKIA" + "A1" * 9 + " and " + "0f" * 14,
    "token=" + "0a" * 14 + " API_KEY = 'short' passwd=longer_one",
    "long " * 3000,
]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs():
    return {i * 3 + 1: text for i, text in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "web", None if text is None else len(text)) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def found(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def test_document_tokens(spark, folder, docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(spark, ranks), special_tokens={})
    expected = Counter()
    for i, text in docs.items():
        ids = known.encode_ordinary(text or "")
        expected[i, len(ids), sha(",".join(map(str, ids))), sha(text or "")] += 1
    assert found(queries.document_tokens(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_near_duplicate_groups(spark, folder, docs):
    prints = {}
    for i, text in docs.items():
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    group = {i: i for i in docs}
    for _ in docs:
        group = {i: min(group[j] for j in docs if (prints[i] ^ prints[j]).bit_count() <= 2) for i in docs}
    expected = Counter((i, f"{prints[i]:016x}", group[i]) for i in docs)
    assert found(queries.near_duplicate_groups(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_secret_spans(spark, folder, docs):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    rules = {"assign": (assign, 1, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
    expected = Counter()
    for i, text in docs.items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (rule, part, least)) in enumerate(rules.items()) for m in rule.finditer(text or "") if len(m[part]) >= least]
        counts = Counter(s[2] for s in spans)
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        expected[i, counts["assign"], counts["access"], counts["hex"], sha(listed), listed] += 1
    assert sum(n for _, n, *_ in expected) > 2
    assert found(queries.secret_spans(spark, folder), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans") == expected


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for i, text in docs.items():
        groups[text or ""].append(i)
    expected = Counter((i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids)
    assert found(queries.exact_duplicates(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_documents_without_repeats(spark, folder, docs):
    seen, expected = {}, Counter()
    for i in sorted(docs):
        words = WORD.findall(docs[i] or "")
        gone = set()
        for k in range(len(words) - 12):
            if seen.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        expected[i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))] += 1
    assert sum(n for _, _, n, _ in expected) > 30
    assert found(queries.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_held_out_documents_are_scored(spark, folder, docs):
    labels = spark.createDataFrame([(i, i % 2) for i in docs], "doc_id long, quality int")
    labels.write.parquet(f"{folder}/labels.parquet")
    held = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in docs}
    for r in queries.document_quality(spark, folder).collect():
        assert r.held_out == held.pop(r.doc_id) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    assert not held
    for r in queries.document_languages(spark, folder).collect():
        text = docs[r.doc_id]
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert r.lang_pred == ("en" if any(c.isalpha() for c in text or "") else "und")


def test_nearest_vectors(spark, folder):
    vectors = {i: [((i * k) % 13 - 6) / 7 for k in range(1, 9)] for i in range(50)}
    rows = [*vectors.items(), (60, None), (80, [float("inf")] * 8)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    whole = {i: [int(64 * x // 1) for x in v] for i, v in vectors.items()}
    expected = Counter()
    for i in (0, 20, 40):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], whole[j])), j) for j in whole if j != i)
        expected.update((i, n + 1, j, -score) for n, (score, j) in enumerate(scores[:20]))
    assert found(queries.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == expected
