"""Embedding groups against brute force, and archives as a round trip."""

import base64
import hashlib

import numpy as np

from encore.llm import embeddings, warc
from encore.session import fresh_path


def test_embedding_links(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        base = rows[rng.integers(len(rows))][1] if i % 3 == 0 and rows else rng.standard_normal(16).tolist()
        rows.append((i, (np.array(base) + 0.02 * rng.standard_normal(16)).tolist(), i % 2))
    rows += [(1000 + i, (np.ones(16) + 0.01 * rng.standard_normal(16)).tolist(), 1) for i in range(400)]  # one large group
    good = len(rows)
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [1.0] * 15 + [None], 1), (2004, [1.0] * 16, None),
             (2005, [], 0)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embeddings.near_duplicates(vectors)
    got = {r.vec_id: r for r in found.collect()}
    matrix = np.array([r[1] for r in rows[:good]])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:good]])
    linked = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    true = {r[0]: int(n) for r, n in zip(rows, linked.sum(1))}
    assert all(got[i].n_links <= n for i, n in true.items())
    assert sum(got[i].n_links for i in true) >= 0.98 * sum(true.values())
    assert all(got[i].n_links == 0 and got[i].kept for i in range(2000, 2006))
    assert embeddings.audit_recall(vectors.where("vec_id < 2000"), found, every=10) >= 0.95
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_links_between_sets_of_close_copies(spark):
    rng = np.random.default_rng(2)

    def beside(v, cosine):
        other = rng.standard_normal(64)
        other -= (other @ v) * v
        return cosine * v + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)

    rows = [(i, rng.standard_normal(64).tolist(), 1) for i in range(500)]
    pairs_of_sets = []
    for noise in (0.0, 0.002):  # equal vectors, and vectors very close to each other
        first = beside(np.eye(64)[len(pairs_of_sets)], 0.5)
        own = [v + noise * rng.standard_normal(64) for v in [first] * 300 + [beside(first, 0.985)] * 300]
        pairs_of_sets.append(range(len(rows), len(rows) + 600))
        rows += [(len(rows) + i, v.tolist(), 1) for i, v in enumerate(own)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    for ids in pairs_of_sets:
        assert {got[i].component_id for i in ids} == {ids[0]}
        assert {got[i].n_links for i in ids} == {599}
        assert [i for i in ids if got[i].kept] == [ids[0]]


def test_vectors_without_near_neighbours_are_not_searched_further(spark):
    rng = np.random.default_rng(3)
    alone = [(i, rng.standard_normal(64).tolist(), 1, 64, 1) for i in range(1500)]
    close = [(2000 + i, (np.eye(64)[0] + 0.01 * rng.standard_normal(64)).tolist(), 1, 64, 1) for i in range(40)]
    unit = [(i, (np.array(v) / np.linalg.norm(v)).tolist(), *rest) for i, v, *rest in alone + close]
    vectors = spark.createDataFrame(unit, "id bigint, vector array<double>, label bigint, size int, copies bigint")
    pairs = embeddings._first_graph(vectors, 0.98, 5).collect()
    assert pairs and all(p.a >= 2000 and p.b >= 2000 for p in pairs)


def test_lengths_of_one_label_do_not_mix(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(5 + i % 3).tolist(), 1) for i in range(300)]
    rows += [(1000 + i, [2.0 * x for x in v], 1) for i, v, _ in rows]  # each vector again, twice as long
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert all(got[i].component_id == got[1000 + i].component_id for i in range(300))
    assert len(got) == 600


def test_archive_round_trip(spark):
    # Made-up pages: markers of the format inside a payload, a long page, copies and missing values.
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "WARC/1.1\r\n\r\n0\r\n\r\n" * 9000), (3, "u", None), (4, "u", ""), (5, "u", "<p>é</p>"),
             (None, "u", "<p>é</p>"), (6, "u", "x" * 100_001)]
    path = fresh_path(spark, "archive-test")
    warc.write_archive(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r.page: r for r in warc.read_archive(spark, path).withColumn("page", warc.page_of("record_id"))
           .withColumn("first", warc.page_of("refers_to")).collect()}
    assert len(got) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == payload
    assert {p: r.first for p, r in got.items() if r.record_type == "revisit"} == {1: 5, None: 5, 3: 4}


def test_plain_and_multi_member_archives():
    import gzip
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    for content in (record * 3, gzip.compress(record) * 3):
        assert [block for _, block in warc.parse_records(memoryview(content))] == [b"hello"] * 3
    assert warc.unchunked(b"3;x=1\r\nabc\r\n2\r\nde\r\n0\r\n\r\n") == b"abcde"
