"""Repeated passages, ranked search and the prefix tree against plain versions on small rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from encore.llm import lexical, repeats, trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _passages():
    """Made-up texts that share passages, repeat themselves, or are odd."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 5000, "ab" * 300, "ab" * 300, prose(40)]
    texts += [prose(rng.randint(0, 30)) + passage[rng.randint(0, 50):rng.randint(150, 250)] + prose(rng.randint(0, 30)) for _ in range(40)]
    texts += [texts[-1], texts[-1] + "!", prose(3000), "日本語" * 50 + passage]
    return [(i, t) for i, t in enumerate(texts)]


def _removed(rows):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        marks = bytearray(len(raw))
        for i in range(len(raw) - repeats.LENGTH + 1):
            window = raw[i:i + repeats.LENGTH]
            if window in seen:
                marks[i:i + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        out[doc] = bytes(b for b, m in zip(raw, marks) if not m), sum(marks)
    return out


def _check_repeats(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("start", F.lit("kept")).repartition(3)
    found = repeats.mark_repeats(docs).withColumn("left", repeats.kept_text(F.coalesce("text", F.lit("")), F.col("removed")))
    found = found.select("doc_id", "start", F.col("left").cast("binary").alias("left"), "removed").collect()
    assert len(found) == len(rows) and {r.start for r in found} == {"kept"}
    assert {r.doc_id: (bytes(r.left), sum(s.end - s.start for s in r.removed)) for r in found} == _removed(rows)


def test_earlier_passages_are_removed(spark):
    _check_repeats(spark, _passages())


def test_windows_of_very_common_passages_are_dealt_singly(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT", 3)
    _check_repeats(spark, _passages())


def test_long_texts_are_read_in_blocks(monkeypatch):
    text = "".join(chr(97 + random.Random(i).randrange(26)) for i in range(3000)).encode()
    whole = [tuple(map(int, r)) for run in repeats.window_keys(text) for r in zip(*run)]
    monkeypatch.setattr(repeats, "BLOCK", 256)
    keys = {}
    for run in repeats.window_keys(text):
        for key, start, windows, _ in zip(*run):
            keys.update({int(start) + i: int(key) for i in range(int(windows))})
    assert keys == {start + i: key for key, start, windows, _ in whole for i in range(windows)}


def test_no_documents_no_repeats(spark):
    assert repeats.mark_repeats(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def _fold(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _ranking(docs, items, top):
    counts = [(d, Counter(_fold(t))) for d, t in docs]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    n, words = len(counts), sum(size for *_, size in counts)
    held = Counter(t for _, c, _ in counts for t in c)
    out = Counter()
    for item, text in items:
        terms = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in set(_fold(text))}
        scores = []
        for d, c, size in counts:
            norm = 10 + 90 * size * n // words
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in terms.items() if t in c)
            if score > 0:
                scores.append((-score, d is None, d or 0, d))
        out.update((item, i + 1, s[3], -s[0]) for i, s in enumerate(sorted(scores, key=lambda s: s[:3])[:top]))
    return out


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(2)
    words = ["the", "of", "Étage", "x1"] * 12 + [f"w{i}" for i in range(300)]
    docs = [(i % 900, " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for i in range(1000)]
    docs += [(None, "w7 THE w7"), (-5, None), (-6, "?!"), (-7, "w1-w2_w3 " * 3000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(1, 30)))) for i in range(30)]
    items += [(3, "The w7"), (None, "w9 w9 w10"), (50, None), (51, "!"), (52, "absent")]
    frames = (spark.createDataFrame(docs, "doc_id bigint, text string").withColumn("score", F.lit(1)).repartition(3),
              spark.createDataFrame(items, "item_id bigint, text string"))
    wanted = _ranking(docs, items, 10)
    monkeypatch.setattr(lexical, "BLOCK", 16)
    assert Counter(map(tuple, lexical.search(*frames).collect())) == wanted
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 12)
    assert Counter(map(tuple, lexical.search(*frames).collect())) == wanted


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert lexical.search(docs.limit(0), items).collect() == [] == lexical.search(docs, items.limit(0)).collect()


def _tree(turns, conversations):
    told = defaultdict(list, {c: [] for c in conversations})
    for conv, turn, role, text in turns:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    order = lambda x: (x[0], x[1], hashlib.md5(f"{len(x[2])}:{x[2]}{x[3]}".encode()).hexdigest())
    told = {c: tuple(x[2:] for x in sorted(t, key=order)) for c, t in told.items()}
    members = defaultdict(list)
    for c, t in told.items():
        for depth in range(len(t) + 1):
            members[t[:depth]].append(c)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in members:
        for depth in range(len(p) + 1):
            leaves[p[:depth]] += not children[p]
            saved[p[:depth]] += (len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0
    return Counter((min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                    hashlib.sha256(",".join(str(c) for c in sorted(m) if told[c] == p).encode()).hexdigest()) for p, m in members.items())


def test_prefix_tree_equals_listing_all_beginnings(spark):
    # Made-up turns: common beginnings, one shared by all of a group, equal conversations, NULLs and ties.
    rng = random.Random(8)
    turns = []
    for conv in range(-3, 400):
        shared = [("system", "be kind")] * 5 if conv % 3 else []
        own = [(rng.choice(["user", None]), rng.choice(["a b", "c", "", None])) for _ in range(rng.randint(0, 6))]
        turns += [(conv, i if i else None, role, text) for i, (role, text) in enumerate(shared + own)]
    turns += [(500, 1, "user", "tie"), (500, 1, "user", "eit"), (None, 1, "user", "lost")] + [(501, i, "user", "long") for i in range(200)]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("depth", F.lit("x")).repartition(4)
    more = spark.createDataFrame([(600,), (3,)], "conv_id bigint")
    wanted = _tree(turns, [600])
    for size in (1000, 60):
        assert Counter(map(tuple, trie.prefix_tree(frame, more, container_turns=size).collect())) == wanted


def test_no_conversations_no_tree(spark):
    assert trie.prefix_tree(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).collect() == []
