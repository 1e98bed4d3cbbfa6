"""Near duplicates by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint bit is set if it is set in over half the hashes of a text's word
shingles.  Distinct fingerprints are indexed by the bits they share: codes in
Gray order form leaves, the bits on which all codes of a node agree move up
into the node, and two nodes whose shared bits already differ too often are
skipped with all codes below them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components, local_roots
from encore.llm.rows import FILE, KEY, ROW, stored, with_row_key

SEED = 42
#: Bytes of text cut into words at a time.
BLOCK = 1 << 20
#: Children of an index node, and node pairs compared at a time.
FAN, FRONTIER = 16, 1 << 20
_GAP = re.compile(rb"[ \t-\r]")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Words of a text, some at a time, cut only at white space."""
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + BLOCK)
        end = gap.start() if gap else len(text)
        yield text[at:end].split()
        at = end


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a UTF-8 text; A-Z count as a-z, repeated shingles count each time.

    A text of fewer words than a shingle is one shingle; without words it is 0.
    """
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for words in _word_blocks(text.lower()):
        words = carried + words
        carried = words[len(words) - shingle_words + 1:] if len(words) >= shingle_words else words
        if len(words) < shingle_words:
            continue
        line = b" ".join(words)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1
        starts = (ends - lengths)[:len(words) - shingle_words + 1].tolist()
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts, ends[shingle_words - 1:].tolist())),
                             np.uint64, len(starts))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
        total += len(starts)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED) if carried else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text").cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*KEY, "doc_id")), pa.array(codes.view(np.int64))], [*KEY, "doc_id", "code"])
    return run


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in Gray order, in which neighbours differ by one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def near_pairs(codes: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct codes that differ in at most ``max_bits`` bits, some at a time."""
    order = np.argsort(gray_rank(codes))
    levels = [(codes[order], np.zeros(len(codes), np.uint64))]
    while len(levels[-1][0]) > FAN:
        shared, open_bits = levels[-1]
        starts = np.arange(0, len(shared), FAN)
        varying = (np.bitwise_or.reduceat(open_bits, starts)
                   | np.bitwise_or.reduceat(shared, starts) ^ np.bitwise_and.reduceat(shared, starts))
        levels.append((shared[starts] & ~varying, varying))
    top = len(levels[-1][0])
    waiting = [(len(levels) - 1, *np.triu_indices(top))]
    while waiting:
        level, a, b = waiting.pop()
        shared, open_bits = levels[level]
        differing = np.bitwise_count((shared[a] ^ shared[b]) & ~(open_bits[a] | open_bits[b]))
        a, b = a[differing <= max_bits], b[differing <= max_bits]
        if level == 0:
            yield order[a[a != b]], order[b[a != b]]
            continue
        below = len(levels[level - 1][0])
        for at in range(0, len(a), FRONTIER // FAN**2):
            x, y = a[at:at + FRONTIER // FAN**2, None, None], b[at:at + FRONTIER // FAN**2, None, None]
            x, y = np.broadcast_arrays(x * FAN + np.arange(FAN)[:, None], y * FAN + np.arange(FAN))
            inside = (x <= y) & (y < below)
            waiting.append((level - 1, x[inside], y[inside]))


def _node_links(max_bits: int):
    """Links within each run of equal ``node``, as a star from its smallest linked code."""
    def links(codes: np.ndarray) -> pa.RecordBatch:
        roots = np.arange(len(codes))
        for a, b in near_pairs(codes, max_bits):
            a, b = roots[a], roots[b]
            roots = local_roots(len(codes), a, b)[roots]
        linked = roots != np.arange(len(codes))
        return pa.RecordBatch.from_arrays([pa.array(codes[linked].view(np.int64)), pa.array(codes[roots[linked]].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, parts = None, []
        for batch in batches:
            nodes = batch.column("node").to_numpy()
            codes = batch.column("code").to_numpy().view(np.uint64)
            cuts = np.flatnonzero(np.diff(nodes)) + 1
            starts, ends = np.r_[0, cuts], np.r_[cuts, len(nodes)]
            for s, e in zip(starts.tolist(), ends.tolist()):
                if nodes[s] != node:
                    if sum(map(len, parts)) > 1:
                        yield links(np.concatenate(parts))
                    node, parts = nodes[s], []
                parts.append(codes[s:e])
        if sum(map(len, parts)) > 1:
            yield links(np.concatenate(parts))
    return run


def _nodes(max_bits: int) -> Column:
    """The top index nodes of a code: its segments, one more than bits may differ.

    Two codes within ``max_bits`` bits agree on a whole segment, so each linked
    pair meets below one of these nodes.
    """
    n = max_bits + 1
    cuts = [64 * i // n for i in range(n + 1)]
    parts = [F.shiftrightunsigned(F.shiftleft("code", 64 - hi), 64 - hi + lo) for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(i), part) for i, part in enumerate(parts)))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its fingerprint and its group of near duplicates.

    Columns: the row key, ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (smallest ID reachable over links of at most ``max_bits``
    differing bits, its own included) and ``kept`` (true for one row of each
    group, the one with the smallest ID).  NULL texts count as empty and texts
    without words have fingerprint 0, linked like any other.  NULL IDs come
    last.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")
    marks = stored(with_row_key(docs).select(*KEY, F.col(id_column).cast("bigint").alias("doc_id"), text)
                   .mapInArrow(_fingerprints(shingle_words), f"{FILE} bigint, {ROW} bigint, doc_id bigint, code bigint"), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), *KEY)).alias("first")
    codes = stored(marks.groupBy("code").agg(first), "codes")
    links = (codes.select("code", F.explode(_nodes(max_bits)).alias("node"))
             .repartition("node").sortWithinPartitions("node")
             .mapInArrow(_node_links(max_bits), "a bigint, b bigint"))
    roots = components(links).withColumnsRenamed({"node": "code"})
    grouped = codes.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    best = grouped.groupBy("root").agg(F.min("first").alias("best"))
    groups = stored(grouped.join(best, "root").select("code", "best"), "near-groups")
    return marks.join(groups, "code").select(
        *KEY, "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.col("best.doc_id").alias("component_id"),
        ((F.col(FILE) == F.col(f"best.{FILE}")) & (F.col(ROW) == F.col(f"best.{ROW}"))).alias("kept"))
