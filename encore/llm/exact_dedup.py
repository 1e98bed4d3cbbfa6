"""Exact duplicates by polynomial fingerprints that compose.

A text's fingerprint is the value of the polynomial whose coefficients are its
bytes, modulo two primes.  Fingerprints of adjacent chunks combine by shifting
the first by the length of the second, so a text of any length is hashed chunk
by chunk.  Texts with equal fingerprints are then compared byte by byte; white
space never counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import FILE, KEY, ROW, stored, with_row_key

#: The two largest primes below 2**31, each with its multiplier.
FIELDS = ((2147483647, 1234567891), (2147483629, 987654323))
CHUNK = 1 << 16
WHITE_SPACE = b" \t\n\v\f\r"
#: Texts compared in one task before their group is split further.
BUCKET = 64


def _powers(prime: int, base: int) -> np.ndarray:
    out, x = np.empty(CHUNK, np.uint64), 1
    for i in range(CHUNK):
        out[i], x = x, x * base % prime
    return out[::-1].copy()


_TABLES: list[np.ndarray] = []


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """Fingerprint of at most ``CHUNK`` bytes, one number per field."""
    if not _TABLES:
        _TABLES.extend(_powers(*field) for field in FIELDS)
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64)
    return tuple(int(values @ powers[CHUNK - len(chunk):]) % prime
                 for powers, (prime, _) in zip(_TABLES, FIELDS))


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two texts set end to end."""
    return tuple((x * pow(base, right_length, prime) + y) % prime
                 for x, y, (prime, base) in zip(left, right, FIELDS))


def fingerprint(text: bytes) -> int:
    """62-bit fingerprint of a whole text."""
    value = (0, 0)
    for at in range(0, len(text), CHUNK):
        chunk = text[at:at + CHUNK]
        value = combine(value, chunk_hash(chunk), len(chunk)) if at else chunk_hash(chunk)
    return value[0] << 31 | value[1]


def _bare_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.binary()):
        yield text.as_py().translate(None, WHITE_SPACE)


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints, sizes, digests = [], [], []
        for text in _bare_texts(batch):
            prints.append(fingerprint(text))
            sizes.append(len(text))
            digests.append(hashlib.sha256(text).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in (FILE, ROW, "doc_id", "n_chars")),
             pa.array(prints, pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            [FILE, ROW, "doc_id", "n_chars", "print", "n_bytes", "text_sha256"])


def _with_print(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = list(_bare_texts(batch))
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(fingerprint, texts), pa.int64()), pa.array(map(len, texts), pa.int64()),
             pa.array(texts, pa.binary()), batch.column("deal")], ["print", "n_bytes", "bare", "deal"])


def same_bytes(a: memoryview, b: memoryview) -> bool:
    """Compare two texts chunk by chunk, stopping at the first difference."""
    return len(a) == len(b) and all(a[i:i + CHUNK] == b[i:i + CHUNK] for i in range(0, len(a), CHUNK))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of equal (print, n_bytes, bucket): its first text, and whether any other differs."""
    schema = pa.schema([("print", pa.int64()), ("n_bytes", pa.int64()), ("copies", pa.int64()),
                        ("bare", pa.binary()), ("differs", pa.bool_()), ("deal", pa.int64())])
    run, row = None, None
    for batch in batches:
        done = []
        keys = zip(*(batch.column(c).to_pylist() for c in ("print", "n_bytes", "bucket", "copies", "differs", "deal")))
        for key, text in zip(keys, batch.column("bare")):
            if key[:3] != run:
                if row:
                    done.append(row)
                run, row = key[:3], [key[0], key[1], key[3], text.as_py(), *key[4:]]
            else:
                row[4] = row[4] or key[4] or not same_bytes(memoryview(row[3]), memoryview(text.as_buffer()))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if row:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, schema.types)], schema=schema)


def _collisions(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``print, n_bytes`` shared by texts that differ.

    Copies are dealt into buckets of about ``BUCKET`` texts, each compared with
    the bucket's first text; the first texts go on to the next repetition until
    every group fits one bucket.
    """
    most = repeated.agg(F.max("copies")).first()[0] or 0
    rows = (docs.select("text", F.xxhash64(*KEY).alias("deal"))
            .mapInArrow(_with_print, "print bigint, n_bytes bigint, bare binary, deal bigint")
            .join(repeated, ["print", "n_bytes"]).withColumn("differs", F.lit(False)))
    while True:
        bucket = F.pmod(F.xxhash64("deal", F.lit(most)), F.ceil(F.col("copies") / BUCKET))
        rows = (rows.withColumn("bucket", bucket.cast("bigint"))
                .repartition("print", "n_bytes", "bucket").sortWithinPartitions("print", "n_bytes", "bucket")
                .mapInArrow(_compare, "print bigint, n_bytes bigint, copies bigint, bare binary, "
                                      "differs boolean, deal bigint"))
        if most <= BUCKET:
            return rows.where("differs").select("print", "n_bytes")
        most = -(-most // BUCKET)
        rows = stored(rows.withColumn("copies", F.ceil(F.col("copies") / BUCKET)), "first-texts")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: which copy of its text stays.

    Columns: the row key, ``doc_id``, ``keep_id`` (ID of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space).  NULL counts as empty text.  Of equal texts the longest original
    stays, then the smallest ID (NULL last), then the first stored row, so
    exactly one row of a group stays even if IDs repeat.  An empty table gives
    an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = with_row_key(docs).select(*KEY, F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))
    marks = stored(docs.withColumn("n_chars", F.length("text")).select(*KEY, "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), "text")
                   .mapInArrow(_mark, f"{FILE} bigint, {ROW} bigint, doc_id bigint, n_chars bigint, "
                                      "print bigint, n_bytes bigint, text_sha256 string"), "fingerprints")
    repeated = stored(marks.groupBy("print", "n_bytes").agg(F.count("*").alias("copies")).where("copies > 1"), "repeated")
    collided = stored(_collisions(docs, repeated), "collisions").distinct().withColumn("collided", F.lit(True))
    # Texts that differ in spite of equal fingerprints are told apart by their digests.
    marks = (marks.join(collided, ["print", "n_bytes"], "left")
             .withColumn("apart", F.when(F.col("collided"), F.col("text_sha256")).otherwise("")))
    rank = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id"), *KEY)
    group = ["print", "n_bytes", "apart"]
    best = stored(marks.groupBy(*group).agg(F.min(rank).alias("best"), F.count("*").alias("group_size")), "groups")
    return marks.join(best, group).select(
        *KEY, "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        ((F.col(FILE) == F.col(f"best.{FILE}")) & (F.col(ROW) == F.col(f"best.{ROW}"))).alias("kept"), "text_sha256")
