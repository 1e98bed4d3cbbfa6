"""Passages that occur earlier in the corpus, found by longest previous factors.

The longest previous factor of a position is the longest string from there that
also starts earlier.  Where it reaches ``LENGTH`` bytes, those bytes repeat and
the later copy can go.  It follows from the suffix array: with suffixes in
order, an earlier match is found at the previous or next suffix that has a
smaller position.

Only text that can repeat is put in suffix order.  Every window of ``LENGTH``
bytes is filed under the least hash of the short strings in it, so equal windows
are filed alike, and windows whose key occurs once are unique.  Neighbouring
windows with one key travel together as a snippet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import FILE, KEY, ROW, stored, with_row_key

#: Bytes that must repeat.
LENGTH = 100
#: Bytes of the short strings whose hashes are compared.
GRAM = 32
#: Window starts handled at once, so that long texts need little memory.
BLOCK = 1 << 20
#: Snippets of one key, as many as a task can put in order, beyond which windows are dealt one by one.
HOT = 50_000
#: Bytes of snippets put in suffix order at once.
SORTED = 1 << 22

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_POSITION = np.uint64((1 << 21) - 1)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position."""
    values, size = _BYTES[text], 1
    while size < GRAM:
        values = values[:-size] * np.uint64(pow(_MULTIPLIER, size, 1 << 64)) + values[size:]
        size *= 2
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(29)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if size < width else values


def window_keys(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one key: ``key, start, windows, inner``.

    ``inner`` tells whether a run may repeat a window of its own, as in "abababab".
    """
    for first in range(0, len(text) - LENGTH + 1, BLOCK):
        hashes = _gram_hashes(np.frombuffer(text, np.uint8, min(BLOCK + LENGTH - 1, len(text) - first), first))
        placed = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
        at = (_least(placed, LENGTH - GRAM + 1) & _POSITION).astype(np.int64)
        keys = hashes[at]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        sizes = np.diff(np.append(starts, len(keys)))
        yield keys[starts].view(np.int64), starts + first, sizes, at[starts + sizes - 1] != at[starts]


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            runs, rows = [], []
            for i, text in enumerate(part.column("text").cast(pa.binary())):
                for run in window_keys(text.as_py()):
                    runs.append((run[0], run[3]))
                    rows.append(np.full(len(run[0]), i))
            if runs:
                key, inner = map(np.concatenate, zip(*runs))
                row = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays([pa.array(key), part.column(FILE).take(row), part.column(ROW).take(row), pa.array(inner)],
                                                 ["key", FILE, ROW, "inner"])


_SNIPPET = [("key", pa.int64()), ("doc_id", pa.int64()), (FILE, pa.int64()), (ROW, pa.int64()), ("start", pa.int64()),
            ("length", pa.int64()), ("inner", pa.bool_()), ("snippet", pa.binary())]


def _rows(rows: list[tuple], fields: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [name for name, _ in fields])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Snippets of a batch of texts under their ``shared`` keys, each distinct one once.

    Later copies within the batch are known to repeat: they come as rows
    without a snippet, adjoining ones as one, under their document's own key.
    The single windows of hot keys come as digests, which tell all that matters.
    """
    for batch in batches:
        seen: set[bytes] = set()
        out: list[tuple] = []
        order = np.lexsort([batch.column(c).to_numpy() for c in (ROW, FILE, "doc_id")])
        for i in order.tolist():
            if not batch.column("shared")[i].is_valid:
                continue
            text = batch.column("text")[i].as_py().encode()
            doc = tuple(batch.column(c)[i].as_py() for c in ("doc_id", FILE, ROW))
            shared = batch.column("shared")[i].values
            keys, hot_keys = shared.field("key").to_numpy(), shared.field("hot").to_numpy(zero_copy_only=False)
            hot_keys = set(keys[hot_keys].tolist())
            begin = end = 0  # of the repeated bytes so far
            for run in window_keys(text):
                for key, start, windows, inner in zip(*(column[np.isin(run[0], keys)].tolist() for column in run)):
                    hot = key in hot_keys
                    for at, n in [(s, 1) for s in range(start, start + windows)] if hot else [(start, windows)]:
                        snippet = text[at:at + n + LENGTH - 1]
                        size = len(snippet)
                        if hot:
                            key, snippet = xxhash.xxh3_64_intdigest(snippet) - (1 << 63), xxhash.xxh3_128_digest(snippet)
                        if snippet not in seen:
                            seen.add(snippet)
                            out.append((key, *doc, at, size, inner and not hot, snippet))
                            continue
                        if at > end:
                            if end:
                                out.append((doc[2], *doc, begin, end - begin, None, None))
                            begin = at
                        end = at + size
            if end:
                out.append((doc[2], *doc, begin, end - begin, None, None))
            if len(out) > 20_000:
                yield _rows(out, _SNIPPET)
                out = []
        if out:
            yield _rows(out, _SNIPPET)


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of each position by its next 64 bytes, doubling the bytes compared; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.zeros(len(text), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(text)]
    size = 8
    while True:
        ranks = np.unique(words, return_inverse=True)[1].astype(np.uint64) + np.uint64(1)
        if size == 64:
            return ranks
        words = ranks << np.uint64(32)
        words[:-size] |= ranks[size:]
        size *= 2


def repeated_windows(text: np.ndarray, starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether the longest previous factor of each start reaches ``LENGTH``.

    ``starts`` are places in ``text``, ``positions`` their order in the corpus.
    Suffixes that agree in ``LENGTH`` bytes are put in the order of their
    positions.  So one with an earlier match follows that match directly: it is
    the previous suffix with a smaller position, and the next one is further away.
    """
    ranks = suffix_ranks(text)
    head, tail = ranks[starts], ranks[starts + LENGTH - 64]
    order = np.lexsort((positions, tail, head))
    matches = (head[order][1:] == head[order][:-1]) & (tail[order][1:] == tail[order][:-1])
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][matches]] = True
    return repeated


_SPAN = [(FILE, pa.int64()), (ROW, pa.int64()), ("start", pa.int64()), ("length", pa.int64())]


def _factors(rows: list[dict]) -> list[tuple]:
    """Repeated spans among distinct snippets, given in the order of the corpus."""
    sizes = np.array([len(r["snippet"]) for r in rows])
    text = np.frombuffer(b"".join(r["snippet"] for r in rows), np.uint8)
    windows = sizes - LENGTH + 1
    row = np.repeat(np.arange(len(rows)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = place + (np.cumsum(sizes) - sizes)[row]
    documents = np.cumsum([i == 0 or (r[FILE], r[ROW]) != (rows[i - 1][FILE], rows[i - 1][ROW]) for i, r in enumerate(rows)])
    at = np.array([r["start"] for r in rows])[row] + place
    found = np.flatnonzero(repeated_windows(text, starts, np.lexsort((at, documents[row])).argsort()))
    if not len(found):
        return []
    new = np.flatnonzero(np.concatenate([[True], (np.diff(found) > 1) | (np.diff(row[found]) > 0)]))
    last = np.append(new[1:], len(found)) - 1
    return [(rows[row[found[a]]][FILE], rows[row[found[a]]][ROW], int(at[found[a]]), int(at[found[b]] - at[found[a]]) + LENGTH)
            for a, b in zip(new.tolist(), last.tolist())]


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of snippets that arrive by key, equal ones together and in the order of the corpus.

    Rows without a snippet are such spans already.
    """
    held: list[dict] = []  # distinct snippets that wait to be put in suffix order
    group: list[dict] = []  # distinct snippets of the current key
    size = 0

    def order(r: dict) -> tuple:
        return r["doc_id"], r[FILE], r[ROW], r["start"]

    def sortable(group: list[dict]) -> bool:
        """Whether snippets of one key may share windows; digests that differ do not."""
        return (len(group) > 1 or bool(group) and group[0]["inner"]) and len(group[0]["snippet"]) >= LENGTH

    for batch in batches:
        spans: list[tuple] = []
        for r in batch.to_pylist():
            if r["snippet"] is None:
                spans.append((r[FILE], r[ROW], r["start"], r["length"]))
                continue
            if group and r["key"] == group[-1]["key"] and r["snippet"] == group[-1]["snippet"]:
                spans.append((r[FILE], r[ROW], r["start"], r["length"]))
                continue
            if group and r["key"] != group[-1]["key"]:
                if sortable(group):
                    held += group
                    size += sum(g["length"] for g in group)
                group = []
                if size > SORTED:
                    spans += _factors(sorted(held, key=order))
                    held, size = [], 0
            group.append(r)
        if spans:
            yield _rows(spans, _SPAN)
    if sortable(group):
        held += group
    spans = _factors(sorted(held, key=order)) if held else []
    if spans:
        yield _rows(spans, _SPAN)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and adjoining spans of each document as one."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        removed = []
        for spans in batch.column("spans"):
            start, length = (spans.values.field(c).to_numpy() for c in ("start", "length"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate((start + length)[order])
            new = np.concatenate([[True], start[1:] > reach[:-1]])
            ends = reach[np.append(new[1:], True)]
            removed.append([{"start": s, "end": e} for s, e in zip(start[new].tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays([batch.column(FILE), batch.column(ROW), pa.array(removed, kind)], [FILE, ROW, "removed"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Row keys of documents with bytes that repeat, and ``removed``: those bytes' spans, ends exclusive.

    ``docs`` has row keys, ``doc_id`` and ``text``.  A byte repeats if it lies in
    a string of ``LENGTH`` bytes that also starts earlier: in a document of
    smaller ``doc_id`` (NULL first, equal ones as stored), or further up in its own.
    """
    text = F.col("text").cast("string")
    filed = docs.where(F.octet_length(text) >= LENGTH).select(*KEY, text.alias("text")).mapInArrow(
        _file, f"key bigint, {FILE} bigint, {ROW} bigint, inner boolean")
    # Filing texts twice costs less than storing a row for each run of windows.
    shared = stored(filed.groupBy("key").agg(F.count("*").alias("runs"), F.max("inner").alias("any")).where("runs > 1 or any")
                    .select("key", (F.col("runs") > HOT).alias("hot")), "shared-keys")
    found = filed.select("key", *KEY).join(shared, "key").groupBy(*KEY).agg(F.collect_set(F.struct("key", "hot")).alias("shared"))
    snippet = f"key bigint, doc_id bigint, {FILE} bigint, {ROW} bigint, start bigint, length bigint, inner boolean, snippet binary"
    # A left join leaves the texts' side as mark_repeats has it, so Spark shuffles them once for both.
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)).alias("doc_id")
    spans = (docs.join(found, KEY, "left").select(*KEY, doc_id, text.alias("text"), "shared").mapInArrow(_cut, snippet)
             .repartition("key").sortWithinPartitions("key", "snippet", "doc_id", *KEY, "start")
             .mapInArrow(_match, f"{FILE} bigint, {ROW} bigint, start bigint, length bigint"))
    return (spans.groupBy(*KEY).agg(F.collect_list(F.struct("start", "length")).alias("spans"))
            .mapInArrow(_joined, f"{FILE} bigint, {ROW} bigint, removed array<struct<start: bigint, end: bigint>>"))


def kept_text(text: Column, removed: Column) -> Column:
    """What is left of a text without the bytes of its ``removed`` spans, end to end; a cut may split a character."""
    raw = F.encode(text, "UTF-8")
    starts = F.concat(F.array(F.lit(0).cast("bigint")), removed["end"])
    ends = F.concat(removed["start"], F.array(F.octet_length(raw).cast("bigint")))
    return F.array_join(F.zip_with(starts, ends, lambda s, e: F.substring(raw, (s + 1).cast("int"), (e - s).cast("int")).cast("string")), "")


def mark_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``removed``: the spans of UTF-8 bytes that repeat an earlier passage.

    See :func:`repeated_spans`.  Texts shorter than ``LENGTH`` bytes, empty and
    NULL ones get an empty list, an empty table an empty result.  The row keys
    stay; a column named ``removed`` is replaced.
    """
    docs = with_row_key(docs).drop("removed")
    return docs.join(repeated_spans(docs), KEY, "left").withColumn("removed", F.coalesce("removed", F.array()))
