"""Tokens, packing, languages, toxicity, chats and personal data on small rows."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm import bpe, chat, language, packing, pii, toxicity

#: Odd texts, made up for these tests.
ODD = [None, "", " ", "it's I'LL don't", "ΑΣ ΣΑΣ İi é café", "foo<|endoftext|>bar", "日本 🎉 ١٢٣ 345", "a" * 3000, "a\x1cb \x85c", "</w> a</w>", "x y " * 5000]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary()


def test_tokens_equal_the_library(spark, vocabulary, sf001):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text").union(spark.createDataFrame([(t,) for t in ODD], "text string"))
    rows = bpe.detokenize(bpe.tokenize(docs, vocabulary), vocabulary, text_column="decoded").collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.tokens == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def _fewest(counts, capacity):
    """A lower bound of the sequences needed: long pieces share with none, others fill what room is left."""
    bounds = []
    for small in range(capacity // 2 + 1):
        alone = sum(k for n, k in counts.items() if n > capacity - small)
        large = [(n, k) for n, k in counts.items() if capacity / 2 < n <= capacity - small]
        rest = sum(n * k for n, k in counts.items() if small <= n <= capacity / 2)
        room = sum((capacity - n) * k for n, k in large)
        bounds.append(alone + sum(k for _, k in large) + max(0, -(-(rest - room) // capacity)))
    return max(bounds)


def test_plan_uses_every_piece_once():
    rng = random.Random(1)
    for capacity in (7, 64, 500):
        counts = Counter(rng.randint(1, capacity) for _ in range(2000))
        patterns = packing.plan(counts, capacity)
        used = Counter()
        for pattern, times in patterns:
            assert sum(pattern) <= capacity
            for length in pattern:
                used[length] += times
        assert used == counts
        assert sum(times for _, times in patterns) <= 1.005 * _fewest(counts, capacity) + 1


def test_packed_pieces_follow_each_other(spark, vocabulary):
    docs = spark.createDataFrame([(i % 50, t) for i, t in enumerate(ODD * 20)], "doc_id bigint, text string")
    rows = packing.pack(packing.pieces(docs, vocabulary, capacity=100), capacity=100).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        assert sum(n for _, n in own) <= 100
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:])) and min(own)[0] == 0
    assert packing.pack(packing.pieces(docs.limit(0), vocabulary)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 3 <> 1"))
    rows = language.predict(docs.where("doc_id % 3 = 1"), model).collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = language.predict(spark.createDataFrame([(None,), ("",), ("12 !",), ("der die das und",)], "text string"), model).collect()
    assert [r.lang_pred for r in odd] == ["und", "und", "und", "de"]
    nothing = language.train(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs.limit(5), nothing).collect()} == {"und"}


def test_languages_are_learnt_from_every_text(spark):
    # Made-up texts, each in letters of its own, so that only texts learnt from are recognised.
    rows = [("".join(chr(0x4E00 + 12 * i + k) for k in range(12)), "ab"[i % 2]) for i in range(1500)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    right = language.predict(docs, language.train(docs)).where("lang = lang_pred").count()
    assert right >= 0.99 * len(rows)


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    examples = toxicity.train(docs, labels.where("doc_id % 3 <> 1"))
    rows = toxicity.score(docs.where("doc_id % 3 = 1"), examples).join(labels, "doc_id").select("toxic", "score").collect()
    toxic, clean = ([r.score for r in rows if r.toxic == y] for y in (1, 0))
    assert sum(s >= 0.7 for s in toxic) >= 0.7 * len(toxic)
    assert sum(s >= 0.7 for s in clean) <= 0.01 * len(clean)
    assert all(r.score < 0.7 for r in toxicity.score(spark.createDataFrame([(None,), ("",), ("!",)], "text string"), examples).collect())


def test_toxicity_is_found_in_every_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    found, total = Counter(), Counter()
    for part in range(3):  # each document is held out once
        examples = toxicity.train(docs, labels.where(f"doc_id % 3 <> {part}"))
        toxic = docs.where(f"doc_id % 3 = {part}").join(labels.where("toxic = 1"), "doc_id")
        for r in toxicity.score(toxic, examples).select("lang", "score").collect():
            total[r.lang] += 1
            found[r.lang] += r.score >= 0.7
    assert len(total) >= 4
    assert all(found[lang] >= 0.7 * n for lang, n in total.items()), (found, total)


def test_nearest_examples_are_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    examples = toxicity.train(docs, labels, least_deviation=3.0)
    dense = []
    for i in range(len(examples.ids)):
        dense.append({t: own[0] for t, (at, weights) in enumerate(examples.postings) if len(own := weights[at == i])})
    for r in docs.limit(40).collect():
        counts = examples.counts(r.text)
        if counts:
            terms, weights = examples.vector(counts)
            query = dict(zip(terms.tolist(), weights))
            cosines = sorted((sum(w * query.get(t, 0) for t, w in d.items()) for d in dense), reverse=True)[:examples.neighbours]
            assert examples.nearest(terms, weights)[1] == pytest.approx([c for c in cosines if c > 0])


def test_chats_can_be_read_back(spark):
    # Made-up turns that quote markers, repeat roles and lack values.
    texts = ["</s>[INST] ok [/INST]", "<|end|><\\|turn|><\\\\|also|>", "<", "", None, "a\\", "|", "[\\INST]"]
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "<|text|>", None]), rng.choice(texts)) for c in range(30) for t in range(rng.randint(1, 12))]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = chats.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.learned_text(F.col("formatted"), F.col("learned")).alias("learned")).collect()
    for r in got:
        own = [(role or "", text or "") for c, _, role, text in sorted(rows, key=lambda x: x[:2]) if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == "".join(text for role, text in own if role == "assistant")


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def _spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) <= 255,
                    "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_fixed_formats_match_plain_search(spark, sf001):
    # Made-up numbers and addresses, strung together at random.
    rng = random.Random(3)
    parts = ["1", "4111", "+1", " ", "-", ".", "@", "a", "é", "(", ")", "111", "😀", "255.", "@b.c", "1.2.3.4", "4111 1111 1111 1111"]
    rows = [("".join(rng.choices(parts, k=40)),) for _ in range(200)] + [(None,), ("",), ("1 " * 3000,), ("x@y.zz " * 700,)]
    docs = spark.createDataFrame(rows, "text string").union(spark.read.parquet(f"{sf001}/documents.parquet").select("text"))
    found = pii.find(docs, pii.train(docs)).select("text", pii.listed(F.col("fixed")).alias("fixed"), "found",
                                                   pii.redact(F.col("text"), F.col("found")).alias("clean")).collect()
    for r in found:
        assert r.fixed == _spans(r.text or "")
        at, want = 0, []
        for start, end, kind in sorted((s.start, s.end, s.kind) for s in r.found):
            if start >= at:
                want.append(r.text[at:start] + f"<{kind}>")
            at = max(at, end)
        assert r.clean == (None if r.text is None else "".join(want) + r.text[at:])


def test_personal_data_outside_the_fixed_formats(spark):
    # Made-up phone numbers and addresses.
    rng = random.Random(5)

    def phone():
        return f"({rng.randint(200, 999)}) 555-{rng.randint(0, 9999):04}"

    docs = spark.createDataFrame([(f"call +1 {phone()} or write to {rng.choice('abcdef')}{i}@mail{i % 7}.example.com today",) for i in range(900)], "text string")
    judge = pii.train(docs)
    local = {phone(): "phone" for _ in range(20)} | {"212-555-0143": "phone", "212.555.0143": "phone", "info@m\u00fcller.example": "email", "anna.b@caf\u00e9.example.com": "email"}
    other = ["2024-03-17", "17.03.2024", "1990-1995", "12 500 000", "20240317", "1.300.2.4", "4111111111111112", "5@12", "left@right"]
    rows = spark.createDataFrame([(f"so {x} there",) for x in [*local, *other]], "text string")
    got = {r.text[3:-6]: r.spans for r in pii.find(rows, judge).select("text", pii.listed(F.col("found")).alias("spans")).collect()}
    assert got == {x: f"{kind}:3:{3 + len(x)}" for x, kind in local.items()} | dict.fromkeys(other, "")


def test_personal_data_is_learnt_from_every_text(spark):
    # Made-up phone numbers in a few of many texts: enough examples only if no text is left out.
    number = F.concat(F.lit("call +1 (212) 555-"), F.lpad((F.col("id") / 1000).cast("int").cast("string"), 4, "0"), F.lit(" today"))
    docs = spark.range(80_000).select(F.when(F.col("id") % 1000 == 0, number).otherwise(F.concat(F.lit("text "), "id")).alias("text"))
    judge = pii.train(docs)
    rows = spark.createDataFrame([("so (305) 555-0199 there",)], "text string")
    assert pii.find(rows, judge).select(pii.listed(F.col("found")).alias("spans")).first().spans == "phone:3:17"
