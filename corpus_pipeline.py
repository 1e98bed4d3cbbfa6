"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before kept: texts in a recognised language,
one copy of each text, one document of each group of near copies, personal
data redacted, and finally packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, exact_dedup, language, packing, pii, simhash
from encore.llm.rows import corpus_table, stored, with_row_key, without_rows


def _whole(docs: DataFrame) -> DataFrame:
    """Texts with their whole documents as one column, so that no name clashes with what an operator adds."""
    return docs.select("text", F.struct("*").alias("doc"))


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognisable language; ``lang`` is left as it is."""
    found = language.predict(_whole(docs), language.train(docs))
    return found.where(F.col("lang_pred") != language.UNDETERMINED).select("doc.*")


def one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the longest as written."""
    docs = with_row_key(docs)
    return without_rows(docs, exact_dedup.mark_duplicates(docs).where(~F.col("kept")))


def one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = with_row_key(docs)
    return without_rows(docs, simhash.near_duplicates(docs).where(~F.col("kept")))


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    found = pii.find(_whole(docs), pii.train(docs)).withColumn("text", pii.redact(F.col("text"), F.col("found")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return found.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096 that hold all documents; one row per piece."""
    return packing.pack(packing.pieces(docs, bpe.read_vocabulary()))


STAGES = [
    ("language", recognised_language),
    ("exact_copies", one_copy),
    ("near_copies", one_near_copy),
    ("personal_data", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
