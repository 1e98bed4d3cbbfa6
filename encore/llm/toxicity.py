"""Toxicity by the nearest labelled examples.

Texts are vectors of TF-IDF weights over all their words and word beginnings
that a few examples hold; terms that tell toxic and clean examples apart weigh
more, but none is left out, so rarer languages and vocabularies count too.

Neighbours are found in a block-max index.  Similar examples lie in one block,
and each term has its largest weight per block.  These bound the cosines a text
can reach in a block, so blocks below the nearest examples so far are skipped and
the neighbours stay exact.  Terms that many examples hold are kept as a matrix,
whose products with many texts are taken at once.  The neighbours' votes,
weighted by cosine, are calibrated on the examples themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import hash_sample, stored

PREFIXES = (4, 5, 6)
#: Words a worker remembers the terms of.
MEMORY = 500_000
#: Examples whose cosines share one upper bound.
BLOCK = 256
#: Terms that at least this share of the examples hold are kept as a matrix.
COMMON = 0.05
#: Texts compared with the examples at once.
BATCH = 64
#: An example and a weight, read together.
_POSTING = np.dtype([("at", np.int32), ("weight", np.float32)])
_WORD = re.compile(r"[^\W\d_]+")


def _terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) > n]]


class Index:
    """Unit vectors in blocks, with the largest weight of every term in each block."""

    def __init__(self, at: np.ndarray, weights: np.ndarray, borders: np.ndarray, size: int):
        held = np.diff(borders)
        term = np.repeat(np.arange(len(held)), held)
        common = held > max(BLOCK, COMMON * size)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        dense = common[term]
        self.matrix = np.zeros((int(common.sum()), size), np.float32)
        self.matrix[self.column[term[dense]], at[dense]] = weights[dense]
        self.size, self.blocks = size, -(-size // BLOCK)
        self.postings = np.empty(int((~dense).sum()), _POSTING)
        self.postings["at"], self.postings["weight"] = at[~dense], weights[~dense]
        cell = term[~dense] * self.blocks + self.postings["at"] // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(held) * self.blocks + 1)).astype(np.int32)
        self.most = np.zeros(len(held) * self.blocks, np.float32)
        np.maximum.at(self.most, cell, self.postings["weight"])
        self.most = self.most.reshape(len(held), self.blocks)

    def cosines(self, vectors: list[tuple[np.ndarray, np.ndarray]], neighbours: int) -> Iterator[np.ndarray]:
        """For each vector its cosines with all examples; those of skipped blocks are too low to count."""
        for first in range(0, len(vectors), BATCH):
            part = vectors[first:first + BATCH]
            dense = np.zeros((len(part), len(self.matrix)), np.float32)
            for row, (terms, weights) in zip(dense, part):
                columns = self.column[terms]
                row[columns[columns >= 0]] = weights[columns >= 0]
            for sums, (terms, weights) in zip((dense @ self.matrix).astype(float), part):
                rare = self.column[terms] < 0
                self._add_rare(sums, terms[rare], weights[rare], neighbours)
                yield sums

    def _add_rare(self, sums: np.ndarray, terms: np.ndarray, weights: np.ndarray, neighbours: int) -> None:
        bound = np.maximum.reduceat(sums, np.arange(0, self.size, BLOCK)) + weights @ self.most[terms] + 1e-6
        order = np.argsort(-bound)
        sure = -(-neighbours // BLOCK) + 1  # full blocks that hold enough examples to compare with
        self._read(sums, terms, weights, np.sort(order[:sure]))
        least = np.partition(sums, -neighbours)[-neighbours] if neighbours <= self.size else 0
        self._read(sums, terms, weights, np.sort(order[sure:][bound[order[sure:]] >= least]))

    def _read(self, sums: np.ndarray, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> None:
        """Add the postings of ``terms`` in ``blocks``."""
        if not len(blocks) or not len(terms):
            return
        # Neighbouring blocks of a term lie next to each other and are read as one.
        new = np.flatnonzero(np.concatenate([[True], np.diff(blocks) > 1]))
        first, last = blocks[new], blocks[np.append(new[1:], len(blocks)) - 1] + 1
        row = terms * self.blocks
        starts = np.concatenate([self.starts[row + b] for b in first])
        lengths = np.concatenate([self.starts[row + b] for b in last]) - starts
        ends = np.cumsum(lengths)
        where = np.repeat(starts - ends + lengths, lengths)
        where += np.arange(len(where))
        read = self.postings.view(np.int64)[where].view(_POSTING)
        sums += np.bincount(read["at"], np.repeat(np.tile(weights, len(first)), lengths) * read["weight"], self.size)


class _Seen(dict):
    """The known terms of each piece of text between white space, worked out when first asked for.

    They are kept as bytes of 32-bit numbers, which join fast.
    """

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, piece: str) -> bytes:
        found = np.array([self.terms[t] for w in _WORD.findall(piece) for t in _terms(w) if t in self.terms], np.int32).tobytes()
        if len(self) < MEMORY and len(piece) < 64:
            self[piece] = found
        return found


@dataclass
class Examples:
    """Labelled examples and their inverted index."""

    ids: np.ndarray
    toxic: np.ndarray
    terms: dict[str, int]
    idf: np.ndarray  #: of each term, times how telling it is
    at: np.ndarray | None = None  #: examples that hold each term, one term after the other
    weights: np.ndarray | None = None  #: and their weights
    borders: list[int] = field(default_factory=list)  #: where each term starts in both
    neighbours: int = 15
    prior: float = 0.1
    slope: tuple[float, float] = (1.0, 0.0)
    seen: _Seen | None = None
    blocks: Index | None = None  #: made by each worker when it first needs it

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": None, "blocks": None}

    def counts(self, text: str) -> dict[int, int]:
        """How often each known term occurs in a text."""
        terms, times = self._counted(text)
        return dict(zip(terms.tolist(), times.astype(np.int64).tolist()))

    def _counted(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        words = Counter(text.lower().split())
        if self.seen is None:
            self.seen = _Seen(self.terms)
        terms = list(map(self.seen.__getitem__, words))
        sizes = np.fromiter(map(len, terms), np.int64, len(terms)) // 4
        times = np.repeat(np.fromiter(words.values(), np.int64, len(words)), sizes)
        found, where = np.unique(np.frombuffer(b"".join(terms), np.int32).astype(np.int64), return_inverse=True)
        return found, np.bincount(where, times, len(found))

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Terms and weights of unit length."""
        return self._unit(np.fromiter(counts, np.int64, len(counts)), np.fromiter(counts.values(), float, len(counts)))

    def _unit(self, terms: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = (1 + np.log(times)) * self.idf[terms]
        return terms, weights / np.sqrt(weights @ weights)

    def vector_of(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """The vector of a text, or None if it holds no known term."""
        terms, times = self._counted(text or "")
        return self._unit(terms, times) if len(terms) else None

    def index(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        terms = np.concatenate([t for t, _ in vectors] or [np.empty(0, np.int64)])
        order = np.argsort(terms, kind="stable")
        self.at = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])[order]
        self.weights = np.concatenate([w for _, w in vectors] or [np.empty(0)])[order]
        self.borders = np.searchsorted(terms[order], np.arange(len(self.terms) + 1)).tolist()
        self.blocks = None

    @property
    def postings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each term the examples that hold it, and their weights."""
        return ((self.at[s:e], self.weights[s:e]) for s, e in zip(self.borders, self.borders[1:]))

    def nearest_to(self, vectors: list[tuple[np.ndarray, np.ndarray]], besides: list[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the examples of highest cosine (ties: first ones) and their cosines, without the one ``besides``."""
        if not self.blocks:
            self.blocks = Index(self.at, self.weights, np.array(self.borders), len(self.ids))
        n = min(self.neighbours, len(self.ids))
        for i, cosines in enumerate(self.blocks.cosines(vectors, n + (besides is not None))):
            if besides is not None:
                cosines[besides[i]] = 0
            best = np.flatnonzero((cosines >= np.partition(cosines, -n)[-n]) & (cosines > 0))
            best = best[np.argsort(-cosines[best], kind="stable")][:n]
            yield best, cosines[best]

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples nearest to one vector, see :meth:`nearest_to`."""
        return next(self.nearest_to([(terms, weights)]))

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """Share of toxic neighbours by cosine; one more vote of weight 1 stands for the usual share."""
        return float((cosines @ self.toxic[found] + self.prior) / (cosines.sum() + 1)) if len(found) else self.prior

    def score(self, vote: float) -> float:
        a, b = self.slope
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a * vote + b))))


def _term_array(text: Column) -> Column:
    """Distinct terms of a text, as :func:`_terms` has them."""
    words = F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""))

    def beginnings(n: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(beginnings, PREFIXES)))


def train(docs: DataFrame, labels: DataFrame, sample_per_label: int = 3000, least_examples: int = 3,
          least_deviation: float = 0.0) -> Examples:
    """Index about ``sample_per_label`` toxic and as many clean examples.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; rows with a
    NULL in either teach nothing.  Terms are those that ``least_examples`` or
    more examples hold and whose share of toxic and of clean examples differs
    by at least ``least_deviation`` standard deviations even without any one of
    them.  A term's weight grows with the square root of that difference.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = stored(hash_sample(labels, sample_per_label, "doc_id", by=F.col("toxic")), "label-sample")
    rows = stored(docs.select("doc_id", "text").where("text is not null").join(picked, "doc_id"), "examples")
    n = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return Examples(np.empty(0, np.int64), np.empty(0), {}, np.empty(0), prior=float(bool(n.get(1))) / 2)
    toxic, clean = F.col("toxic_docs") / n[1], F.col("clean_docs") / n[0]
    overall = (F.col("toxic_docs") + F.col("clean_docs")) / (n[0] + n[1])
    left = F.abs(toxic - clean) - F.when(toxic > clean, 1 / n[1]).otherwise(1 / n[0])  # without any one example
    deviation = F.greatest(left, F.lit(0.0)) / F.sqrt(overall * (1 - overall) * (1 / n[0] + 1 / n[1]) + 1e-9)
    terms = (rows.select("toxic", F.explode(_term_array(F.col("text"))).alias("term")).groupBy("term")
             .agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs"))
             .where(F.col("toxic_docs") + F.col("clean_docs") >= least_examples).where(deviation >= least_deviation)
             .select("term", (F.col("toxic_docs") + F.col("clean_docs")).alias("docs"), deviation.alias("deviation")).orderBy("term").toArrow())
    idf = np.log((n[0] + n[1]) / terms["docs"].to_numpy()) + 1e-3
    examples = Examples(np.empty(0, np.int64), np.empty(0), {t: i for i, t in enumerate(terms["term"].to_pylist())},
                        idf * np.sqrt(terms["deviation"].to_numpy() + 0.01))

    @F.pandas_udf("terms array<int>, counts array<int>")
    def known(texts: pd.Series) -> pd.DataFrame:
        counts = [sorted(examples.counts(text).items()) for text in texts]
        return pd.DataFrame({"terms": [[t for t, _ in c] for c in counts], "counts": [[k for _, k in c] for c in counts]})

    table = rows.select("doc_id", "toxic", known("text").alias("known")).select("doc_id", "toxic", "known.*").toArrow()
    columns = [table[c].to_numpy() for c in ("terms", "counts")]
    found = sorted(zip(table["doc_id"].to_pylist(), table["toxic"].to_pylist(), *columns), key=lambda r: (r[0], r[2].tolist(), r[3].tolist()))
    with_terms = [r for r in found if len(r[2])]
    examples.ids = np.array([r[0] for r in with_terms], np.int64)
    examples.toxic = np.array([r[1] for r in with_terms], float)
    examples.prior = min(0.3, share.get(1, 0) / sum(share.values()))
    vectors = [examples.vector(dict(zip(r[2].tolist(), r[3].tolist()))) for r in with_terms]
    order = _similar_together(vectors, len(idf))
    with_terms, vectors = [with_terms[i] for i in order], [vectors[i] for i in order]
    examples.ids, examples.toxic = examples.ids[order], examples.toxic[order]
    examples.index(vectors)

    votes = np.array([examples.vote(*near) for near in examples.nearest_to(vectors, list(range(len(vectors))))]
                     + [examples.prior] * (len(found) - len(with_terms)))
    truth = np.array([r[1] for r in with_terms] + [r[1] for r in found if not len(r[2])], float)
    weight = np.where(truth == 1, share[1] / n[1], share[0] / n[0])
    examples.slope = _logistic(votes, truth, weight / weight.sum())
    return examples


def _similar_together(vectors: list[tuple[np.ndarray, np.ndarray]], terms: int, directions: int = 4) -> np.ndarray:
    """An order of vectors in which similar ones are close: by the signs of their main directions."""
    at = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
    term, weight = (np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in (list(x) for x in zip(*vectors) or ((), ())))
    near = np.random.default_rng(0).standard_normal((len(vectors), directions))
    for _ in range(10):  # power iteration
        across = np.stack([np.bincount(term, weight * column[at], terms) for column in near.T], 1)
        near = np.linalg.qr(np.stack([np.bincount(at, weight * column[term], len(vectors)) for column in across.T], 1))[0]
    return np.lexsort((near[:, 1], *(near[:, i] > 0 for i in range(1, near.shape[1]))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> tuple[float, float]:
    """Slope and shift of a logistic curve fitted by Newton's method."""
    x = np.stack([x, np.ones(len(x))], 1)
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(2), x.T @ (weight * (y - p)) - penalty * a)
        a = a + step
        if np.abs(step).max() < 1e-8:
            break
    return float(a[0]), float(a[1])


def score(docs: DataFrame, examples: Examples, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``evidence``.

    ``evidence`` lists the IDs of the nearest examples that are toxic, nearest
    first.  Whole texts are read; NULL, empty and wordless texts get the score
    of a text without any known term.
    """
    @F.pandas_udf("score double, evidence array<bigint>")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            nothing = np.empty(0, np.int64), np.empty(0)
            scores, evidence = [], []
            for first in range(0, len(series), BATCH):
                vectors = [examples.vector_of(text) for text in series[first:first + BATCH]]
                near = examples.nearest_to([v for v in vectors if v])
                for found, cosines in (next(near) if v else nothing for v in vectors):
                    scores.append(examples.score(examples.vote(found, cosines)))
                    evidence.append(examples.ids[found[examples.toxic[found] == 1]])
            yield pd.DataFrame({"score": scores, "evidence": evidence})

    return (docs.withColumn("encore_toxicity", judge(F.col(text_column)))
            .withColumns({"score": F.col("encore_toxicity.score"), "evidence": F.col("encore_toxicity.evidence")})
            .drop("encore_toxicity"))
