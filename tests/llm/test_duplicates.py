"""Exact and near duplicates against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from encore.llm import exact_dedup, simhash
from encore.llm.components import components, local_roots

SCHEMA = "doc_id bigint, text string, kept string"  # a column named like one of the results


def _texts():
    rng = random.Random(5)
    words = [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(400)]
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.choice([1, 2, 3, 40, 200])))
        rows.append((i, text, "x"))
        if i % 3 == 0:
            rows.append((100 + i, text.replace(" ", "\n "), None))
        if i % 4 == 0:
            rows.append((200 + i, text + " end", ""))
    return rows + [(300, None, None), (301, "", None), (302, " \t", None), (None, "a", None), (7, "a", None), (7, "a", None),
                   (303, "é😀 " * 40_000, None), (304, "é😀" * 40_000, None)]


def test_fingerprints_combine():
    text = bytes(range(256)) * 1000
    left, right = text[:50_000], text[50_000:100_000]
    joined = exact_dedup.combine(exact_dedup.chunk_hash(left), exact_dedup.chunk_hash(right), len(right))
    assert joined[0] << 31 | joined[1] == exact_dedup.fingerprint(text[:100_000])


def test_exact_duplicates(spark):
    rows = _texts()
    got = exact_dedup.mark_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = defaultdict(list)
    for doc, text, _ in rows:
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc is None, doc or 0))
    want = sorted((str(doc if not none else None), str(min(own)[2]), len(own), hashlib.sha256(text.encode()).hexdigest())
                  for text, own in groups.items() for _, none, doc in own)
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_texts_with_equal_fingerprints_are_told_apart(spark, monkeypatch):
    rows = [(i, f"text {i % 3}", None) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    marks = exact_dedup.with_row_key(docs).selectExpr("text", *exact_dedup.KEY)
    repeated = spark.createDataFrame([(exact_dedup.fingerprint(b"text0"), 5, 3)], "print bigint, n_bytes bigint, copies bigint")
    assert exact_dedup._collisions(marks, repeated).count() == 0
    clash = spark.createDataFrame([(1, 1, 0, 3, False, 0, b"a"), (1, 1, 0, 3, False, 0, b"b")],
                                  "print bigint, n_bytes bigint, bucket bigint, copies bigint, differs boolean, deal bigint, bare binary")
    out = clash.coalesce(1).mapInArrow(exact_dedup._compare, "print bigint, n_bytes bigint, copies bigint, bare binary, differs boolean, deal bigint")
    assert [r.differs for r in out.collect()] == [True]


def _fingerprint(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    rows = [r for r in _texts() if r[0] != 7]
    got = {str(r.doc_id): r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    codes = {str(doc): _fingerprint(text or "") for doc, text, _ in rows}
    assert {d: f"{c:016x}" for d, c in codes.items()} == {d: r.fingerprint for d, r in got.items()}
    for a in codes:
        for b in codes:
            if (codes[a] ^ codes[b]).bit_count() <= 2:
                assert got[a].component_id == got[b].component_id
    assert sum(r.kept for r in got.values()) == len({r.component_id for r in got.values()})


def test_index_finds_every_near_pair():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 2**63, 300, dtype=np.uint64)
    codes = np.unique(np.concatenate([codes, codes ^ np.uint64(5), codes[:100] ^ np.uint64(1 << 40), np.arange(200, dtype=np.uint64)]))
    found = {tuple(sorted(p)) for a, b in simhash.near_pairs(codes, 2) for p in zip(a.tolist(), b.tolist())}
    near = np.bitwise_count(codes[:, None] ^ codes) <= 2
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(near, 1)))}


def test_components(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (9, 2), (2, 9), (None, 1), (7, 2)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 2: 2, 7: 2, 9: 2}
    assert local_roots(5, np.array([4, 3]), np.array([3, 1])).tolist() == [0, 1, 2, 1, 1]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_duplicates(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
