"""Bounded samples of groups of any size."""

from pyspark.sql import functions as F

from encore.llm.rows import hash_bound, hash_sample


def test_a_group_of_any_size_gives_the_stated_number():
    for distinct in (301, 10**6, 10**9, 10**13):
        expected = hash_bound(300, distinct) / 2**63 * distinct
        assert abs(expected - 300) < 0.01
    assert hash_bound(300, 300) == 2**63 - 1


def test_repeated_texts_count_once(spark):
    common = spark.range(50_000).select(F.lit("en").alias("lang"), F.lit("the same").alias("text"))
    others = spark.range(4_000).select(F.lit("en").alias("lang"), F.concat(F.lit("text "), "id").alias("text"))
    few = spark.range(90).select(F.lit("de").alias("lang"), (F.col("id") % 3).cast("string").alias("text"))
    rows = hash_sample(common.union(others).union(few), 400, "text", by=F.col("lang")).collect()
    picked = [r.text for r in rows if r.lang == "en"]
    assert len(picked) == len(set(picked)) and 300 < len(picked) < 500
    assert sorted(r.text for r in rows if r.lang == "de") == ["0", "1", "2"]


def test_packing_keeps_further_columns(spark):
    from encore.llm import packing
    names = ["count", "rank", "bucket", "first_rank", "place", "n", "encore"]
    rows = spark.range(500).select((F.col("id") % 90 + 1).alias("length"), *[(F.col("id") * i).alias(n) for i, n in enumerate(names, 2)])
    packed = packing.pack(rows, capacity=100)
    assert packed.columns == [*rows.columns, "sequence_id", "offset"]
    assert sorted(map(tuple, packed.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))
    assert packed.select("sequence_id", "offset").distinct().count() == 500
