"""Ranked lexical search: the best documents for each query text.

Documents are indexed once: every partition of them becomes shards, each an
inverted index of the queries' terms.  A shard is searched in two ways at once.
The short posting lists of a query are summed term at a time into accumulators.
These then act as one more posting list beside the long ones, which are read
document at a time: blocks of documents whose upper bound cannot reach the best
scores so far are skipped.  Skipping never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.rows import stored

#: Documents whose scores share one upper bound.
BLOCK = 128
#: Queries searched in one pass over the index; their terms are held by every task.
QUERIES_AT_ONCE = 2000
#: Everything but digits, ASCII letters and characters beyond ASCII separates terms.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOLD = bytes(b if b > 127 or chr(b).isalnum() and not 65 <= b <= 90 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Stands for a NULL document ID, so that those rank last among equal scores.
_NO_ID = np.iinfo(np.int64).max
_INDEX = "ids array<bigint>, lengths binary, total bigint, terms array<int>, held array<bigint>, at binary, tf binary"


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, with only A-Z lower-cased."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_distinct(F.filter(F.split(lowered, SEPARATORS), lambda t: t != ""))


def _index(vocabulary: dict[bytes, int]):
    """Turns batches of documents into shards: lengths, and postings ordered by term and document."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(batch.num_rows, np.int64)
            found = [np.empty(0, np.int64)]
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                words = text.as_py().translate(_FOLD).split() if text.is_valid else []
                lengths[i] = len(words)
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                found.append(known[known >= 0] * batch.num_rows + i)
            postings, tf = np.unique(np.concatenate(found), return_counts=True)
            terms, held = np.unique(postings // batch.num_rows, return_counts=True)
            some = np.flatnonzero(lengths)
            at = (np.cumsum(lengths > 0) - 1)[postings % batch.num_rows]
            yield pa.RecordBatch.from_pylist([{
                "ids": batch.column("doc_id").take(pa.array(some)).to_pylist(), "lengths": lengths[some].tobytes(),
                "total": int(lengths.sum()), "terms": terms.tolist(), "held": held.tolist(),
                "at": at.astype(np.int32).tobytes(), "tf": tf.astype(np.int32).tobytes(),
            }], pa.schema([("ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("total", pa.int64()),
                           ("terms", pa.list_(pa.int32())), ("held", pa.list_(pa.int64())), ("at", pa.binary()), ("tf", pa.binary())]))
    return index


@dataclass
class Best:
    """The highest scores found so far, equal ones by ascending ID."""

    size: int
    scores: np.ndarray
    ids: np.ndarray

    @property
    def least(self) -> int:
        """The score a document needs to enter."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            scores, ids = np.concatenate([self.scores, scores[enough]]), np.concatenate([self.ids, ids[enough]])
            first = np.lexsort((ids, -scores))[:self.size]
            self.scores, self.ids = scores[first], ids[first]


class Shard:
    """An inverted index with the score every posting adds and, per term and block, the largest of them."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, terms: np.ndarray, held: np.ndarray,
                 at: np.ndarray, tf: np.ndarray, weights: np.ndarray):
        self.ids, self.at, self.held = ids, at, held
        self.row = {t: i for i, t in enumerate(terms.tolist())}
        self.blocks = -(-len(ids) // BLOCK)
        tf = tf.astype(np.int64)
        self.adds = np.repeat(weights[terms], held) * (1_000_000_000 * tf // (1000 * tf + 8 * norms[at]))
        cell = np.repeat(np.arange(len(terms)), held) * self.blocks + at // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(terms) * self.blocks + 1))
        self.most = np.zeros(len(terms) * self.blocks, np.int64)
        filled, first = np.unique(cell, return_index=True)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.adds, first)
        self.most = self.most.reshape(len(terms), self.blocks)

    def _accumulate(self, rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents in any of the short lists ``rows``, ascending, with their summed scores."""
        spans = [slice(self.starts[r * self.blocks], self.starts[(r + 1) * self.blocks]) for r in rows]
        if not spans:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        docs, where = np.unique(np.concatenate([self.at[s] for s in spans]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, where, np.concatenate([self.adds[s] for s in spans]))
        return docs, sums

    def search(self, terms: list[int], best: Best) -> None:
        """Add this shard's documents for a query's terms to ``best``."""
        rows = sorted((self.row[t] for t in terms if t in self.row), key=lambda r: self.held[r])
        room, short = len(self.ids) // 4, 0
        while short < len(rows) and self.held[rows[short]] <= room:
            room -= self.held[rows[short]]
            short += 1
        docs, sums = self._accumulate(rows[:short])
        long = np.array(rows[short:], np.int64)
        bound = np.zeros(self.blocks, np.int64)
        np.maximum.at(bound, docs // BLOCK, sums)
        bound += self.most[long].sum(0)
        edges = np.searchsorted(docs, np.arange(self.blocks + 1) * BLOCK)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] < best.least:
                break
            first = block * BLOCK
            scores = np.zeros(min(BLOCK, len(self.ids) - first), np.int64)
            mine = slice(edges[block], edges[block + 1])
            scores[docs[mine] - first] = sums[mine]
            for cell in (long * self.blocks + block).tolist():
                span = slice(self.starts[cell], self.starts[cell + 1])
                scores[self.at[span] - first] += self.adds[span]
            best.add(scores, self.ids[first:first + BLOCK])


def _search(queries: list[tuple[int | None, list[int]]], weights: np.ndarray, documents: int, words: int, top: int):
    """Searches all shards of a task for every query; one row per query and document that stays."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(top, np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                lengths = np.frombuffer(row["lengths"].as_py(), np.int64)
                if not len(lengths):
                    continue
                shard = Shard(row["ids"].values.fill_null(_NO_ID).to_numpy(), 10 + 90 * lengths * documents // words,
                              row["terms"].values.to_numpy(), row["held"].values.to_numpy(),
                              np.frombuffer(row["at"].as_py(), np.int32), np.frombuffer(row["tf"].as_py(), np.int32), weights)
                for (_, terms), found in zip(queries, best):
                    shard.search(terms, found)
        for number, ((item_id, _), found) in enumerate(zip(queries, best)):
            n = len(found.ids)
            yield pa.RecordBatch.from_arrays([pa.array([number] * n, pa.int64()), pa.array([item_id] * n, pa.int64()),
                                              pa.array(found.ids, mask=found.ids == _NO_ID), pa.array(found.scores)],
                                             ["query", "item_id", "doc_id", "score"])
    return search


def _ranked(docs: DataFrame, queries: list, top: int) -> DataFrame:
    vocabulary: dict[str, int] = {}
    numbered = [(q["item_id"], [vocabulary.setdefault(t, len(vocabulary)) for t in q["terms"]]) for q in queries]
    index = stored(docs.mapInArrow(_index({t.encode(): i for t, i in vocabulary.items()}), _INDEX), "lexical-index")
    documents, words = index.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # At most one row per query term.
    held = index.select(F.explode(F.arrays_zip("terms", "held")).alias("t")).groupBy("t.terms").agg(F.sum("t.held").alias("docs"))
    for r in held.collect():
        weights[r["terms"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["docs"] + 1)))
    found = index.mapInArrow(_search(numbered, weights, documents, words, top),
                             "query bigint, item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each row of ``items``: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``.  A score
    sums, over an item's distinct terms, the term's weight times its saturated
    count in the document, less for longer documents; all in whole numbers.
    Only scores above 0 count; equal ones rank by ascending ``doc_id``, NULL last.
    Repeated rows count separately, on either side.  NULL, empty and wordless
    texts are never found and find nothing; empty tables give an empty result.
    Items are searched ``QUERIES_AT_ONCE`` at a time, each time against all documents.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(items.select(F.col("item_id").cast("bigint").alias("item_id"), terms_of(F.col("text")).alias("terms")), "lexical-items")
    passes = max(1, -(-items.count() // QUERIES_AT_ONCE))
    dealt = F.pmod(F.xxhash64("item_id", "terms"), F.lit(passes))
    result = None
    for number in range(passes):
        queries = items.where(dealt == number).collect() if passes > 1 else items.collect()
        found = _ranked(docs, [q for q in queries if q["terms"]], top)
        result = found if result is None else result.unionByName(found)
    return result
