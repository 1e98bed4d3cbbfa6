"""Listening analytics over the star schema.

Queries take *weighted plays*: fact rows projected on the columns a query
needs, with ``n`` the number of facts each row stands for (see
``encore.operators.star.weighted_songplays`` and ``weigh``).  Counting is a
sum of ``n``, so a query first shrinks the facts to its grouping keys and only
then joins the (much smaller) dimensions.  A dimension row that occurs twice
counts a fact twice, as a join does.

Groups compare text exactly; NULL forms its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import star
from encore.operators.star_sql import STAR_SQL
from encore.operators.topk import top_k, top_k_per_group



def _sum_n(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n").alias("n"))


def _with_songs_and_artists(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                            keys: list[str]) -> DataFrame:
    g = _sum_n(plays, keys + ["song_id", "artist_id"])
    g = g.join(songs.select("song_id", "title"), "song_id")
    return g.join(artists.select("artist_id", "name"), "artist_id")


def sample_plays(songplays: DataFrame, n: int = 5) -> DataFrame:
    """A handful of play facts: time, user, tier and place."""
    return songplays.select("start_time", "user_id", "level", "location").limit(n)


def first_matching_plays(events: DataFrame, catalog: DataFrame, n: int = 5, probes: tuple[int, ...] = (200, 20_000)) -> DataFrame:
    """``n`` play facts: time, user, tier and place; all of them if there are fewer.

    A growing number of plays is fetched and matched with the catalog until
    enough of them match, so the log is read whole only if hardly any play does.
    """
    spark, shown = events.sparkSession, ["start_time", "user_id", "level", "location"]
    played = star.plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    for size in probes:
        some = spark.createDataFrame(played.take(size), played.schema)
        found = star.songplay_facts(some, catalog).select(*shown).limit(n)
        rows = found.collect()
        if len(rows) == n:
            return spark.createDataFrame(rows, found.schema)
    return star.songplay_facts(events, catalog).select(*shown).limit(n)


def top_songs(plays: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played (song title, artist name) pairs; namesakes merge."""
    g = _with_songs_and_artists(plays, songs, artists, [])
    g = g.groupBy("title", "name").agg(F.sum("n").alias("num_plays"))
    return top_k(g, "num_plays", ["title", "name"], k)


def top_artists(plays: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The k most played artist names; artist IDs sharing a name merge."""
    g = _sum_n(plays, ["artist_id"]).join(artists.select("artist_id", "name"), "artist_id")
    g = g.groupBy("name").agg(F.sum("n").alias("num_plays"))
    return top_k(g, "num_plays", ["name"], k)


def top_listeners(plays: DataFrame, users: DataFrame, k: int = 5) -> DataFrame:
    """The k listener names with the most plays; users sharing a name merge."""
    g = _sum_n(plays, ["user_id"]).join(users.select("user_id", "first_name", "last_name"),
                                        "user_id")
    g = g.groupBy("first_name", "last_name").agg(F.sum("n").alias("num_plays"))
    return top_k(g, "num_plays", ["first_name", "last_name"], k)


def users_per_level(users: DataFrame) -> DataFrame:
    """User rows per tier; every tie row counts."""
    return users.groupBy("level").agg(F.count("user_id").alias("num_users"))


def avg_plays_per_user_by_level(plays: DataFrame) -> DataFrame:
    """Plays, listeners and plays per listener in each tier of the fact."""
    g = plays.groupBy("level").agg(F.sum("n").alias("num_plays"),
                                   F.count_distinct("user_id").alias("num_users"))
    return g.select("level", "num_plays", "num_users",
                    F.try_divide(F.col("num_plays").cast("double"), F.col("num_users"))
                    .alias("avg_plays"))


def top_songs_per_level(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                        k: int = 10) -> DataFrame:
    g = _with_songs_and_artists(plays, songs, artists, ["level"])
    g = g.groupBy("level", "title", "name").agg(F.sum("n").alias("num_plays"))
    return top_k_per_group(g, ["level"], "num_plays", ["title", "name"], k)


def _plays_listeners(plays: DataFrame, keys: list[str]) -> DataFrame:
    return plays.groupBy(*keys).agg(F.sum("n").alias("plays"),
                                    F.count_distinct("user_id").alias("listeners"))


def plays_per_hour(plays: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day over all dates."""
    return _plays_listeners(plays, ["hour"])


def hourly_plays_by_level(plays: DataFrame) -> DataFrame:
    return _plays_listeners(plays, ["hour", "level"])


def top_locations(plays: DataFrame, k: int = 10) -> DataFrame:
    return top_k(_plays_listeners(plays, ["location"]), "plays", ["location"], k)


def plays_by_user_agent(plays: DataFrame) -> DataFrame:
    return _plays_listeners(plays, ["user_agent"])


def plays_by_weekday(plays: DataFrame) -> DataFrame:
    """Weekdays against weekends: plays, listeners, active dates and plays per date."""
    g = plays.groupBy("weekday").agg(F.sum("n").alias("plays"),
                                     F.count_distinct("user_id").alias("listeners"),
                                     F.count_distinct("date").alias("days"))
    return g.select("weekday", "plays", "listeners", "days",
                    F.try_divide(F.col("plays").cast("double"), F.col("days"))
                    .alias("plays_per_day"))


def daily_active_users(plays: DataFrame) -> DataFrame:
    paid = F.when(F.col("level") == "paid", F.col("user_id"))
    return plays.groupBy(F.col("date").alias("day")).agg(
        F.sum("n").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct(paid).alias("paid_listeners"))


def user_activity(plays: DataFrame) -> DataFrame:
    return plays.groupBy("user_id").agg(
        F.sum("n").alias("plays"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("date").alias("active_days"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


def session_summary(plays: DataFrame) -> DataFrame:
    return plays.groupBy("session_id", "user_id").agg(
        F.sum("n").alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
        F.count_distinct("song_id").alias("distinct_songs"))


def monthly_top_artists(plays: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    g = _sum_n(plays, ["year", "month", "artist_id"])
    g = g.join(artists.select("artist_id", "name"), "artist_id")
    g = g.groupBy("year", "month", "name").agg(F.sum("n").alias("num_plays"))
    return top_k_per_group(g, ["year", "month"], "num_plays", ["name"], k)


def weekly_top_songs(plays: DataFrame, songs: DataFrame, artists: DataFrame,
                     k: int = 10) -> DataFrame:
    g = _with_songs_and_artists(plays, songs, artists, ["year", "week"])
    g = g.groupBy("year", "week", "title", "name").agg(F.sum("n").alias("num_plays"))
    return top_k_per_group(g, ["year", "week"], "num_plays", ["title", "name"], k)


def songs_never_played(songs: DataFrame, plays: DataFrame) -> DataFrame:
    """Song rows whose song_id no fact carries."""
    return songs.join(plays.select("song_id"), "song_id", "left_anti")


def artist_listeners(plays: DataFrame) -> DataFrame:
    """Per artist ID, without merging namesakes."""
    paid = F.when(F.col("level") == "paid", F.col("n")).otherwise(F.lit(0))
    return plays.groupBy("artist_id").agg(
        F.sum("n").alias("plays"),
        F.count_distinct("user_id").alias("listeners"),
        F.count_distinct("song_id").alias("songs"),
        F.sum(paid).alias("paid_plays"))


def plays_by_release_decade(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Plays by release decade of the song; year 0 (unknown) gives decade 0."""
    year = F.col("year").cast("int")
    g = _sum_n(plays, ["song_id", "user_id"]).join(songs.select("song_id", "year"), "song_id")
    return _plays_listeners(g.withColumn("decade", year - year % 10), ["decade"])


def _week_start(day):
    """Monday of a date's ISO week (dayofweek is 1 on Sunday)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def listener_retention(plays: DataFrame) -> DataFrame:
    """Weekly retention of listeners by the week of their first play.

    For each cohort (the Monday of the week holding a user's first play) and
    each later week offset, the number of the cohort's users with a play in
    that week.  Every step is an aggregate over (user, week) pairs, so one
    very active user adds one row per week, not one per play.
    """
    weeks = (plays.where(F.col("user_id").isNotNull())
             .select("user_id", _week_start(F.col("date")).alias("week")).distinct())
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                      .alias("week_offset"), "user_id")
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("active_users")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_users",
                                                     "active_users")


def plays_by_gender(plays: DataFrame, users: DataFrame) -> DataFrame:
    g = _sum_n(plays, ["user_id", "level"]).join(users.select("user_id", "gender"), "user_id")
    return _plays_listeners(g, ["gender", "level"])


# Reference SQL (DuckDB, over the typed input tables), one statement per query.
def _top(select: str, order: str, k: int) -> str:
    return STAR_SQL + f"{select} ORDER BY {order} LIMIT {k}"


def _top_per(inner: str, groups: str, order: str, k: int, cols: str) -> str:
    return STAR_SQL + (f"SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {groups} "
                       f"ORDER BY {order}) AS pos FROM ({inner}) g) r WHERE pos <= {k}")


TOP_SONGS_SQL = _top(
    "SELECT s.title, a.name, count(*)::BIGINT AS num_plays FROM sp "
    "JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id "
    "GROUP BY s.title, a.name",
    "num_plays DESC, title ASC NULLS FIRST, name ASC NULLS FIRST", 10)
TOP_ARTISTS_SQL = _top(
    "SELECT a.name, count(*)::BIGINT AS num_plays FROM sp "
    "JOIN artists a ON a.artist_id = sp.artist_id GROUP BY a.name",
    "num_plays DESC, name ASC NULLS FIRST", 5)
TOP_LISTENERS_SQL = _top(
    "SELECT u.first_name, u.last_name, count(*)::BIGINT AS num_plays FROM sp "
    "JOIN users u ON u.user_id = sp.user_id GROUP BY u.first_name, u.last_name",
    "num_plays DESC, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST", 5)
USERS_PER_LEVEL_SQL = STAR_SQL + (
    "SELECT level, count(user_id)::BIGINT AS num_users FROM users GROUP BY level")
AVG_PLAYS_PER_USER_BY_LEVEL_SQL = STAR_SQL + (
    "SELECT level, count(*)::BIGINT AS num_plays, count(DISTINCT user_id)::BIGINT AS num_users, "
    "count(*)::DOUBLE / count(DISTINCT user_id) AS avg_plays FROM sp GROUP BY level")
TOP_SONGS_PER_LEVEL_SQL = _top_per(
    "SELECT sp.level, s.title, a.name, count(*)::BIGINT AS num_plays FROM sp "
    "JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id "
    "GROUP BY sp.level, s.title, a.name",
    "level", "num_plays DESC, title ASC NULLS FIRST, name ASC NULLS FIRST", 10,
    "level, title, name, num_plays")
_HOUR = "hour(start_time)::SMALLINT"
PLAYS_PER_HOUR_SQL = STAR_SQL + (
    f"SELECT {_HOUR} AS hour, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners "
    "FROM sp GROUP BY 1")
HOURLY_PLAYS_BY_LEVEL_SQL = STAR_SQL + (
    f"SELECT {_HOUR} AS hour, level, count(*)::BIGINT AS plays, "
    "count(DISTINCT user_id)::BIGINT AS listeners FROM sp GROUP BY 1, 2")
PLAYS_BY_WEEKDAY_SQL = STAR_SQL + (
    "SELECT isodow(start_time) BETWEEN 1 AND 5 AS weekday, count(*)::BIGINT AS plays, "
    "count(DISTINCT user_id)::BIGINT AS listeners, count(DISTINCT start_time::DATE)::BIGINT AS days, "
    "count(*)::DOUBLE / count(DISTINCT start_time::DATE) AS plays_per_day FROM sp GROUP BY 1")
DAILY_ACTIVE_USERS_SQL = STAR_SQL + (
    "SELECT start_time::DATE AS day, count(*)::BIGINT AS plays, "
    "count(DISTINCT user_id)::BIGINT AS listeners, "
    "count(DISTINCT CASE WHEN level = 'paid' THEN user_id END)::BIGINT AS paid_listeners "
    "FROM sp GROUP BY 1")
USER_ACTIVITY_SQL = STAR_SQL + (
    "SELECT user_id, count(*)::BIGINT AS plays, count(DISTINCT session_id)::BIGINT AS sessions, "
    "count(DISTINCT start_time::DATE)::BIGINT AS active_days, min(start_time) AS first_play, "
    "max(start_time) AS last_play FROM sp GROUP BY user_id")
SESSION_SUMMARY_SQL = STAR_SQL + (
    "SELECT session_id, user_id, count(*)::BIGINT AS plays, min(start_time) AS first_play, "
    "max(start_time) AS last_play, count(DISTINCT song_id)::BIGINT AS distinct_songs "
    "FROM sp GROUP BY session_id, user_id")
TOP_LOCATIONS_SQL = _top(
    "SELECT location, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners "
    "FROM sp GROUP BY location", "plays DESC, location ASC NULLS FIRST", 10)
PLAYS_BY_USER_AGENT_SQL = STAR_SQL + (
    "SELECT user_agent, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners "
    "FROM sp GROUP BY user_agent")
MONTHLY_TOP_ARTISTS_SQL = _top_per(
    "SELECT year(start_time)::SMALLINT AS year, month(start_time)::SMALLINT AS month, a.name, "
    "count(*)::BIGINT AS num_plays FROM sp JOIN artists a ON a.artist_id = sp.artist_id "
    "GROUP BY 1, 2, 3",
    "year, month", "num_plays DESC, name ASC NULLS FIRST", 5, "year, month, name, num_plays")
WEEKLY_TOP_SONGS_SQL = _top_per(
    "SELECT year(start_time)::SMALLINT AS year, weekofyear(start_time)::SMALLINT AS week, "
    "s.title, a.name, count(*)::BIGINT AS num_plays FROM sp "
    "JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id "
    "GROUP BY 1, 2, 3, 4",
    "year, week", "num_plays DESC, title ASC NULLS FIRST, name ASC NULLS FIRST", 10,
    "year, week, title, name, num_plays")
SONGS_NEVER_PLAYED_SQL = STAR_SQL + (
    "SELECT song_id, title, artist_id, year, duration FROM songs "
    "WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.song_id = songs.song_id)")
ARTIST_LISTENERS_SQL = STAR_SQL + (
    "SELECT artist_id, count(*)::BIGINT AS plays, count(DISTINCT user_id)::BIGINT AS listeners, "
    "count(DISTINCT song_id)::BIGINT AS songs, "
    "count(*) FILTER (WHERE level = 'paid')::BIGINT AS paid_plays FROM sp GROUP BY artist_id")
PLAYS_BY_RELEASE_DECADE_SQL = STAR_SQL + (
    "SELECT s.year::INT - s.year::INT % 10 AS decade, count(*)::BIGINT AS plays, "
    "count(DISTINCT sp.user_id)::BIGINT AS listeners FROM sp JOIN songs s ON s.song_id = sp.song_id "
    "GROUP BY 1")
LISTENER_RETENTION_SQL = STAR_SQL + (
    ", weeks AS (SELECT DISTINCT user_id, date_trunc('week', start_time)::DATE AS week FROM sp "
    "WHERE user_id IS NOT NULL), cohorts AS (SELECT user_id, min(week) AS cohort_week FROM weeks "
    "GROUP BY user_id) "
    "SELECT c.cohort_week, (datediff('day', c.cohort_week, w.week) // 7)::INT AS week_offset, "
    "(SELECT count(*) FROM cohorts c2 WHERE c2.cohort_week = c.cohort_week)::BIGINT AS cohort_users, "
    "count(*)::BIGINT AS active_users FROM weeks w JOIN cohorts c USING (user_id) GROUP BY 1, 2")
PLAYS_BY_GENDER_SQL = STAR_SQL + (
    "SELECT u.gender, sp.level, count(*)::BIGINT AS plays, "
    "count(DISTINCT sp.user_id)::BIGINT AS listeners FROM sp JOIN users u ON u.user_id = sp.user_id "
    "GROUP BY 1, 2")
