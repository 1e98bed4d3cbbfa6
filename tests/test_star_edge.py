"""The star transforms and the five classic reports on the hand-made edge fixture."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from encore import schemas
from encore.operators import star
from encore.plans import analytics
from tests.edge_fixture import sid, staged


def tuples(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_songplays_fan_out_and_drop_unmatched(spark):
    ev, cat = staged(spark)
    facts = star.songplay_facts(ev, cat)
    assert facts.count() == 6
    assert tuples(facts, "user_id", "song_id") == sorted(
        [(1, sid("SO", 1)), (1, sid("SO", 1)), (1, sid("SO", 2)), (2, sid("SO", 3)),
         (4, sid("SO", 4)), (5, sid("SO", 4))])
    assert facts.select("songplay_id").distinct().count() == 6


def test_users_keep_ties_and_drop_logged_out_and_null_auth(spark):
    ev, _ = staged(spark)
    users = star.public(star.users_latest(ev))
    assert tuples(users, "user_id", "level") == [(1, "paid"), (2, "free"), (2, "paid"),
                                                 (3, "free"), (5, "free")]


def test_users_single_gives_one_whole_row_per_user(spark):
    ev, _ = staged(spark)
    users = star.public(star.users_latest_single(ev))
    rows = tuples(users, "user_id", "first_name", "level")
    assert [r[0] for r in rows] == [1, 2, 3, 5]
    assert (2, "Sam", "free") in rows or (2, "Sam", "paid") in rows


def test_songs_distinct_tuples_with_whole_second_durations(spark):
    _, cat = staged(spark)
    songs = star.public(star.songs_dim(cat))
    assert songs.count() == 4
    d = dict(tuples(songs, "song_id", "duration"))
    assert d[sid("SO", 1)] == Decimal("219.00000") and d[sid("SO", 2)] == Decimal("100.00000")
    assert dict(tuples(songs, "song_id", "year"))[sid("SO", 2)] == 0


def test_artists_take_one_whole_record(spark):
    _, cat = staged(spark)
    artists = star.public(star.artists_dim(cat))
    assert artists.count() == 3
    row = artists.where(F.col("artist_id") == sid("AR", 1)).first()
    assert (row["location"], row["latitude"], row["longitude"]) == (
        "Memphis", Decimal("36.00000"), Decimal("-91.00000"))


def test_time_dimension_calendar_edges(spark):
    ev, _ = staged(spark)
    time = star.time_dim(ev)
    assert time.count() == 7
    weekend = {r[0].date() for r in time.where(~F.col("weekday")).select("start_time").collect()}
    assert weekend == {datetime.date(2018, 11, 3), datetime.date(2018, 11, 4)}
    dec31 = time.where(F.col("start_time").cast("date") == F.lit("2018-12-31").cast("date")).first()
    assert (dec31["week"], dec31["year"]) == (1, 2018)


def _dims(spark):
    ev, cat = staged(spark)
    return (ev, cat, star.public(star.songs_dim(cat)), star.public(star.artists_dim(cat)),
            star.public(star.users_latest(ev)))


def test_top_songs_merge_by_display_names(spark):
    ev, cat, songs, artists, _ = _dims(spark)
    got = analytics.top_songs(star.weighted_songplays(ev, cat, ["song_id", "artist_id"]), songs, artists)
    assert tuples(got, "title", "name", "num_plays") == sorted(
        [("Alpha", "Ann", 2), ("Gamma", "Bob", 2), ("Alpha", "Bob", 1), ("Beta", "Ann", 1)])


def test_top_artists_merge_namesakes(spark):
    ev, cat, _, artists, _ = _dims(spark)
    got = analytics.top_artists(star.weighted_songplays(ev, cat, ["artist_id"]), artists)
    assert tuples(got, "name", "num_plays") == [("Ann", 3), ("Bob", 3)]


def test_top_listeners_count_tie_rows(spark):
    ev, cat, _, _, users = _dims(spark)
    got = analytics.top_listeners(star.weighted_songplays(ev, cat, ["user_id"]), users)
    assert tuples(got, "first_name", "last_name", "num_plays") == [("Kim", "Lee", 4), ("Sam", "Roe", 2)]


def test_users_per_level(spark):
    *_, users = _dims(spark)
    assert tuples(analytics.users_per_level(users), "level", "num_users") == [("free", 3), ("paid", 2)]


def test_weighted_plays_equal_counted_facts(spark):
    ev, cat = staged(spark)
    cols = ["user_id", "song_id", "level", "hour"]
    w = star.weighted_songplays(ev, cat, cols).groupBy(*cols).agg(F.sum("n").alias("n"))
    direct = star.weigh(star.songplay_facts(ev, cat), cols)
    assert tuples(w, *cols, "n") == tuples(direct, *cols, "n")


def test_a_very_popular_song_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up plays, 60 % of them of one song, by many users.
        n = F.when(F.col("id") % 10 < 6, 0).otherwise(F.col("id") % 500).cast("string")
        events = spark.range(0, 60_000, numPartitions=8).select(
            F.lit(schemas.PLAY_PAGE).alias("page"), F.concat(F.lit("song"), n).alias("song"), F.concat(F.lit("artist"), n).alias("artist"),
            F.col("id").cast("string").alias("userId"))
        catalog = spark.range(500).select(F.concat(F.lit("song"), "id").alias("title"), F.concat(F.lit("artist"), "id").alias("artist_name"))
        plays = star.weighted_songplays(events, catalog, ["user_id"])
        assert plays.groupBy().sum("n").first()[0] == 60_000
        plays = plays.groupBy("user_id").count()
        plays.collect()
        assert "skew=true" in plays._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
