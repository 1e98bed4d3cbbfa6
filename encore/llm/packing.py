"""Packing token sequences of fixed capacity from pieces of documents.

How many pieces there are of each length is all that packing depends on, and
there are at most ``capacity`` lengths, so the plan is made from those counts.
Starting with the longest piece, the free room is looked up among the sums of
one, two or three available lengths; an exact match closes the sequence
without waste, otherwise the longest piece that fits goes in.  Each such
pattern is used as often as its lengths last.  The pieces then take their
places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.bpe import encoder
from encore.llm.rows import stored

#: Pieces of one length that are ranked together in one task.
BUCKET = 128


def _exact(available: np.ndarray, room: int, pairs: dict[int, int]) -> list[int] | None:
    """One, two or three available lengths that sum to ``room``, the largest first.

    ``available[n]`` counts pieces of length n.  ``pairs`` remembers for a sum
    the larger half of a pair found earlier; it is looked up again once used up.
    """
    if available[room]:
        return [room]

    def pair(total: int) -> list[int] | None:
        if total < 2:
            return None
        a = pairs.get(total, -1)
        if a == 0 or a > 0 and available[a] and available[total - a] and (a * 2 != total or available[a] > 1):
            return [a, total - a] if a else None
        high = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (available[high] > 0) & (available[total - high] > 0) & ((2 * high != total) | (available[high] > 1))
        pairs[total] = int(high[fits.argmax()]) if fits.any() else 0  # lengths only run out, so 0 stays right
        return [pairs[total], total - pairs[total]] if pairs[total] else None

    if found := pair(room):
        return found
    for first in np.flatnonzero(available[:room])[::-1].tolist():
        found = pair(room - first)
        if found and all(available[n] >= k for n, k in Counter([first, *found]).items()):
            return [first, *found]
    return None


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths, each with the number of sequences that use it.

    ``counts`` gives the number of pieces of each length from 1 to ``capacity``.
    There are at most a few patterns per length, however many pieces there are.
    """
    available = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        available[length] = n
    patterns, pairs = [], {}
    for length in range(capacity, 0, -1):
        while available[length]:
            pattern, room = [length], capacity - length
            available[length] -= 1
            while room:
                rest = _exact(available, room, pairs)
                if not rest:
                    fitting = np.flatnonzero(available[:room])
                    rest = [int(fitting[-1])] if len(fitting) else []
                if not rest:
                    break
                for n in rest:
                    available[n] -= 1
                pattern += rest
                room -= sum(rest)
            uses = Counter(pattern)
            more = min(int(available[n]) // k for n, k in uses.items())
            for n, k in uses.items():
                available[n] -= more * k
            patterns.append((pattern, more + 1))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, pieces per sequence, first sequence, offset) in order of rank."""
    taken: Counter = Counter()
    places: dict[int, list] = {}
    sequence = 0
    for pattern, times in patterns:
        offset = 0
        for length, k in sorted(Counter(pattern).items(), reverse=True):
            places.setdefault(length, []).append((taken[length], k, sequence, offset))
            taken[length] += k * times
            offset += k * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pieces(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_token: int = 1,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token sequences of all documents, cut only where longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32`` of its little-endian 32-bit token numbers.  Every document
    ends with ``end_token``, so a NULL or empty text gives one piece of length 1.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(own.encode(text.as_py() or ""), end_token).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    rows.append((doc, start // capacity, start, len(part), zlib.crc32(part.tobytes())))
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack(parts: DataFrame, capacity: int = 4096) -> DataFrame:
    """``parts`` (with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Every row gets a place; the pieces of a sequence follow each other without
    gaps from offset 0.  Rows may repeat, and further columns stay, but for two of
    these names.  An empty table gives an empty result.
    """
    parts = stored(parts, "pieces")
    lengths = parts.groupBy("length").count()
    counts = {r["length"]: r["count"] for r in lengths.collect()}
    places = _places(plan(counts, capacity))

    # Ranks among equal lengths: within small buckets, plus the sizes of the buckets before.
    # Two hashes order the rows of a bucket, so a task that runs again ranks them alike.
    bucket, rank = "encore_bucket", "encore_rank"
    sizes = stored(lengths.select(F.col("length"), F.ceil(F.col("count") / BUCKET).alias("encore_spread")), "lengths")
    dealt = stored(parts.join(sizes, "length").withColumn(bucket, F.pmod(F.xxhash64(*parts.columns), F.col("encore_spread")))
                   .drop("encore_spread"), "dealt")
    before = Window.partitionBy("length").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(dealt.groupBy("length", bucket).agg(F.count(F.lit(1)).alias("n"))
                    .select("length", bucket, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("encore_first")), "ranks")
    within = Window.partitionBy("length", bucket).orderBy(F.xxhash64(*parts.columns), F.xxhash64(F.lit(1), *parts.columns))
    ranked = (dealt.withColumn(rank, F.row_number().over(within) - 1)
              .join(starts, ["length", bucket]).withColumn(rank, F.col(rank) + F.col("encore_first")))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(rank), 2), np.int64)
        length, rank = length.to_numpy(), rank.to_numpy()
        for n in np.unique(length):
            own = length == n
            rows = places[int(n)]
            first, k, sequence, offset = rows[np.searchsorted(rows[:, 0], rank[own], "right") - 1].T
            turn = rank[own] - first
            out[own] = np.stack([sequence + turn // k, offset + turn % k * n], 1)
        return pd.DataFrame({"sequence_id": out[:, 0], "offset": out[:, 1]})

    kept = [c for c in parts.columns if c not in ("sequence_id", "offset")]
    return ranked.withColumn("encore_place", place("length", rank)).select(*kept, "encore_place.sequence_id", "encore_place.offset")
