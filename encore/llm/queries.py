"""The operators applied to the tables of a folder, with the settings used in production.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``labels``, ``pages`` and ``embeddings``, and returns one row per row of its
table unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, embeddings, exact_dedup, language, lexical, packing, pii, repeats, simhash, toxicity, warc
from encore.llm.rows import KEY, corpus_table
from encore.session import fresh_path

#: A text's toxicity score from which it counts as toxic.
TOXIC = 0.7


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by its ID."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; models learn from documents that are not held out."""
    docs = corpus_table(spark, sf_dir, "documents")
    model = language.train(docs.where(~held_out()))
    return language.predict(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which copy of each document's text stays, white space aside."""
    return exact_dedup.mark_duplicates(corpus_table(spark, sf_dir, "documents")).drop(*KEY)


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's tokens and of the text decoded from them."""
    return bpe.round_trip_digests(corpus_table(spark, sf_dir, "documents"), bpe.read_vocabulary())


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, their digest, and all spans."""
    docs = corpus_table(spark, sf_dir, "documents")
    found = pii.find(docs.select("doc_id", "text"), pii.train(docs))
    counts = [F.size(F.filter("fixed", _of_kind(kind))).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.listed(F.col("fixed")), 256).alias("base_sha256"),
                        pii.listed(F.col("found")).alias("spans"))


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings within each label."""
    return embeddings.near_duplicates(corpus_table(spark, sf_dir, "embeddings"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form at two or fewer differing bits."""
    return simhash.near_duplicates(corpus_table(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and return what reading the archives gives."""
    path = fresh_path(spark, "archive")
    warc.write_archive(corpus_table(spark, sf_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        warc.page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").alias("refers_to"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 4096; one row per piece."""
    return packing.pack(packing.pieces(corpus_table(spark, sf_dir, "documents"), bpe.read_vocabulary()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score and nearest toxic examples of every document; held-out labels teach nothing."""
    docs = corpus_table(spark, sf_dir, "documents")
    examples = toxicity.train(docs, corpus_table(spark, sf_dir, "labels").where(~held_out()))
    return toxicity.score(docs.select("doc_id", "text"), examples).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "evidence")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier leaves of every document."""
    docs = repeats.mark_repeats(corpus_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return docs.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"),
                       F.sha2(repeats.kept_text(F.col("text"), F.col("removed")), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.search(corpus_table(spark, sf_dir, "documents"), corpus_table(spark, sf_dir, "benchmark"))
