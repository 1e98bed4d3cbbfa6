"""Appends by several writers at once."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from encore.session import fresh_path
from encore.warehouse import Warehouse
from encore.writers import RANGE, claim_range, with_keys_of_range


def test_ranges_claimed_at_once_differ(spark):
    folder = fresh_path(spark, "claims")
    with ThreadPoolExecutor(8) as pool:
        numbers = list(pool.map(lambda _: claim_range(spark, folder, 3), range(40)))
    assert len(set(numbers)) == 40 and min(numbers) >= 3


def test_appends_at_once_keep_all_rows_under_unique_keys(spark):
    first = Warehouse.fresh(spark, "t_writers")
    first.append("song_staging", _songs(spark, "before", 10))

    def write(i):
        wh = Warehouse(spark, first.database, several_writers=True)
        return [wh.append("song_staging", _songs(spark, f"{i}-{j}", 500)) for j in range(2)]

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(4))) == [[500, 500]] * 4
    rows = Warehouse(spark, first.database).table("song_staging")
    assert rows.count() == rows.select("id").distinct().count() == rows.select("title").distinct().count() == 4010
    assert rows.where("title like 'before%'").agg(F.max("id")).first()[0] < rows.where("title not like 'before%'").agg(F.min("id")).first()[0]


def test_failed_append_adds_nothing(spark):
    made = Warehouse.fresh(spark, "t_writers_fail")
    wh = Warehouse(spark, made.database, several_writers=True)
    schema = "user_id int, _src_user_id string, first_name string, last_name string, gender string, level string"
    good, bad = (1, "1", "A", "B", "F", "free"), (None, "x", "A", "B", "F", "free")
    with pytest.raises(Exception, match="users."):
        wh.append("users", spark.createDataFrame([good] * 50 + [bad], schema))
    assert wh.count("users") == 0
    assert wh.append("users", spark.createDataFrame([good], schema)) == 1 and wh.count("users") == 1


def test_keys_stay_in_their_range(spark):
    ids = [r.id for r in with_keys_of_range(spark.range(1000).repartition(7).select(F.col("id").alias("x")), "id", 5).collect()]
    assert len(set(ids)) == 1000 and 5 * RANGE <= min(ids) and max(ids) < 6 * RANGE


def _songs(spark, label, n):
    columns = {"song_id": F.lit("SO1"), "title": F.concat(F.lit(f"{label} "), F.col("id").cast("string"))}
    columns |= {c: F.lit(None) for c in ("num_songs", "artist_name", "artist_latitude", "year", "duration", "artist_id",
                                         "artist_longitude", "artist_location")}
    return spark.range(n).select(*[v.alias(k) for k, v in columns.items()])
