"""Table writes: checks that fail a write, key ranges, repeated and incremental loads."""

import os

import pytest
from pyspark.sql import functions as F

from encore.operators import star
from encore.plans.incremental import IncrementalLogLoad
from encore.session import fresh_path
from encore.sources.raw_log import parse_log_lines, read_paths
from encore.sources.tables import read_table
from encore.warehouse import Warehouse
from tests.compare import rows_of_spark
from tests.edge_fixture import EVENTS, staged


def _fails_and_keeps(wh, table, rows):
    before = wh.count(table)
    with pytest.raises(Exception):
        wh.append(table, rows)
    assert wh.count(table) == before


def test_blank_user_id_on_a_matched_play_fails_songplays(spark):
    events = EVENTS + [("", None, None, "Logged In", "free", "NextSong", "Gamma", "Bob",
                        "2018-11-06 10:00:00")]
    ev, cat = staged(spark, events)
    wh = Warehouse.fresh(spark, "t_blank")
    wh.append("songplays", star.songplay_rows(*staged(spark)))
    _fails_and_keeps(wh, "songplays", star.songplay_rows(ev, cat))
    _fails_and_keeps(wh, "users", star.users_latest(ev))


def test_ill_fitting_values_fail_their_tables(spark):
    bad_level = EVENTS + [("9", "A", "B", "Logged In", "premium", "Home", None, None,
                           "2018-11-06 10:00:00")]
    ev, _ = staged(spark, bad_level)
    wh = Warehouse.fresh(spark, "t_fit")
    _fails_and_keeps(wh, "users", star.users_latest(ev))
    cat = spark.createDataFrame([("SO1", "T", "AR1", 40000, 10.0), ("SO2", "T", "AR1", 1, 10000.0)],
                                "song_id string, title string, artist_id string, year int, "
                                "duration double").selectExpr(
        "song_id", "title", "artist_id", "year", "CAST(duration AS DECIMAL(18,0)) AS duration")
    _fails_and_keeps(wh, "songs", star.songs_dim(cat.limit(1)))
    _fails_and_keeps(wh, "songs", star.songs_dim(cat.where("song_id = 'SO2'")))


def test_null_timestamp_fails_time(spark):
    ev, _ = staged(spark)
    ev = ev.withColumn("ts", F.when(F.col("userId") == "3", None).otherwise(F.col("ts")))
    wh = Warehouse.fresh(spark, "t_time")
    _fails_and_keeps(wh, "time", star.time_dim(ev))


def test_appended_keys_exceed_earlier_keys(spark):
    wh = Warehouse.fresh(spark, "t_keys")
    ev, cat = staged(spark)
    wh.append("songplays", star.songplay_rows(ev, cat))
    first_max = wh.table("songplays").agg(F.max("songplay_id")).first()[0]
    wh.append("songplays", star.songplay_rows(ev, cat))
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert len(ids) == len(set(ids)) == 12
    assert sorted(ids)[6] > first_max


def _raw(spark, folder):
    paths = read_paths(read_table(spark, folder, "log_jsonpaths"))
    return read_table(spark, folder, "song_files"), read_table(spark, folder, "log_lines"), paths


def test_incremental_load_survives_stops_and_reruns(spark, sf001):
    files, lines, paths = _raw(spark, sf001)
    loader = IncrementalLogLoad(spark, fresh_path(spark, "t_incr"), paths)
    october = lines.where(F.col("file").startswith("log_data/2026/10/"))
    loader.run(october, stop_before_record=True)       # stopped before recording its files
    assert loader.loaded_files().count() == 0
    assert loader.run(october) > 0                     # redone: replaces, adds nothing twice
    assert loader.run(october) == 0                    # nothing new
    assert loader.run(lines) > 0                       # the other months
    parsed = parse_log_lines(lines, paths)
    got = loader.staged()
    assert rows_of_spark(got.drop("id")) == rows_of_spark(parsed.records().drop("id"))
    assert got.select("id").distinct().count() == got.count()
    assert rows_of_spark(loader.load_errors()) == rows_of_spark(parsed.rejects())
