"""Language identification with string kernels.

Two texts are as alike as the n-grams they share: the kernel counts the
distinct character n-grams of one to ``MAX_N`` letters present in both, over
the geometric mean of how many each has.  A sample of labelled texts serves as
landmarks (the Nystroem approximation), on which one ridge regression per
language is solved; a batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import stored

MAX_N = 3
#: n-grams are numbered by a hash of this many bits.
HASH_BITS = 16
UNDETERMINED = "und"
BATCH = 128


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.uint32)


def ngrams(text: str) -> np.ndarray:
    """Distinct n-gram numbers of a text; empty if it has no letter.

    Case does not count, and anything between two words is one gap.
    """
    points = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = points[np.r_[True, (points[1:] != 0) | (points[:-1] != 0)]]
    if len(points) < 3:
        return np.empty(0, np.int64)
    found, value = [], np.zeros(len(points), np.uint64)
    for n in range(1, MAX_N + 1):
        value = value[:len(points) - n + 1] * np.uint64(0x110000) + points[n - 1:]
        found.append((value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS))
    found = np.concatenate(found).astype(np.int64)
    last = _scratch()
    last[found] = places = np.arange(len(found), dtype=np.int32)
    return found[last[found] == places]


@lru_cache(1)
def _scratch() -> np.ndarray:
    return np.empty(1 << HASH_BITS, np.int32)


@dataclass
class LanguageModel:
    """What every n-gram and a constant say for each language."""

    languages: list[str]
    weights: np.ndarray      #: n-gram numbers x languages
    shift: np.ndarray        #: of each language

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        out = kernel(texts, self.weights) + self.shift
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)


def kernel(texts: list[np.ndarray], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each text (as n-gram numbers) with each column of ``landmarks``."""
    return np.array([landmarks[grams].sum(0, dtype=float) / len(grams) ** 0.5 for grams in texts])


def _size_class(grams: np.ndarray) -> int:
    return len(grams).bit_length()


def _labelled_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            grams = ngrams(text.as_py())
            if len(grams):
                yield lang, grams


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and size class: the sum of its texts' unit vectors."""
    sums: dict[tuple[str, int], np.ndarray] = {}
    for lang, grams in _labelled_ngrams(batches):
        own = sums.setdefault((lang, _size_class(grams)), np.zeros(1 << HASH_BITS))
        own[grams] += len(grams) ** -0.5
    for (lang, size), own in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang], "size": pa.array([size], pa.int32()), "total": pa.array([own.astype(np.float32)])})


def _join_sums(parts: pa.Table) -> pa.Table:
    total = np.sum([x.values.to_numpy() for x in parts["total"]], axis=0, dtype=float)
    return parts.slice(0, 1).set_column(2, "total", pa.array([(total / np.sqrt(total @ total)).astype(np.float32)]))


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "lang", steps: int = 15) -> LanguageModel:
    """Fit a model on all labelled texts, in few ``steps`` so that it stays sure of short texts too.

    Rows without a label or text, and texts without letters, teach nothing.
    Tasks add up the texts; only the sums, whose size does not depend on the
    number of texts, reach the driver.  Without any usable row the model knows
    no language and every text is undetermined.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    schema = "lang string, size int, total array<float>"
    # Few tasks with many texts each, since every task returns sums of the same size.
    sums = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(_add_up, schema)
    means = sums.groupBy("lang", "size").applyInArrow(_join_sums, schema).toArrow().sort_by([("lang", "ascending"), ("size", "ascending")])
    languages = sorted(set(means["lang"].to_pylist()))
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((1 << HASH_BITS, len(languages)), np.float32), np.zeros(len(languages)))
    landmarks = np.stack([x.values.to_numpy() for x in means["total"]], 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _labelled_ngrams(batches)
        while part := list(islice(texts, BATCH)):
            yield pa.RecordBatch.from_pydict({"label": [float(languages.index(lang)) for lang, _ in part],
                                              "near": list(kernel([grams for _, grams in part], landmarks))})

    near = stored(rows.mapInArrow(compare, "label double, near array<double>"), "language-kernel")
    fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=steps).fit(near.select("label", array_to_vector("near").alias("features")))
    weights = landmarks @ fitted.coefficientMatrix.toArray().T
    return LanguageModel(languages, weights.astype(np.float32), fitted.interceptVector.toArray())


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (the model's probability, 0 to 1).

    A NULL text or one without letters is ``und`` with score 0.  Whole texts are
    read; columns of ``docs`` with these two names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            names, scores = [UNDETERMINED] * len(series), np.zeros(len(series))
            waiting: list[tuple[int, np.ndarray]] = []

            def flush() -> None:
                if waiting:
                    p = model.probabilities([g for _, g in waiting])
                    for (i, _), best, value in zip(waiting, p.argmax(1), p.max(1)):
                        names[i], scores[i] = model.languages[best], min(float(value), 1.0)
                    waiting.clear()

            for i, text in enumerate(series):
                grams = ngrams(text) if text and model.languages else ()
                if len(grams):
                    waiting.append((i, grams))
                if len(waiting) == BATCH:
                    flush()
            flush()
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    found = score(F.col(text_column))
    return (docs.withColumn("encore_language", found)
            .withColumns({"lang_pred": F.col("encore_language.lang_pred"), "score": F.col("encore_language.score")})
            .drop("encore_language"))
