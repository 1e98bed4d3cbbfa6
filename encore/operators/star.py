"""The five star-schema transforms, from staging rows to star rows.

Each transform is a pure ``DataFrame -> DataFrame`` function.  Conversions use
``try_cast`` so a bad value becomes NULL here; the table layer turns such
values into a failed write (see :mod:`encore.operators.constraints`), which
keeps a strict cast from being pushed below a join onto rows the join drops.
Columns named ``_src_*`` carry the source values those checks need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.functions import calendar_parts, int_text, utc_date
from encore.operators.star_sql import STAR_SQL
from encore.operators.surrogate import surrogate_id

# Fact columns taken from the event, and how.
EVENT_SIDE = {
    "start_time": lambda: F.col("ts"),
    "user_id": lambda: int_text("userId"),
    "level": lambda: F.col("level"),
    "session_id": lambda: int_text("sessionId"),
    "location": lambda: F.col("location"),
    "user_agent": lambda: F.col("userAgent"),
    # Calendar parts of start_time, as the time dimension defines them.
    "hour": lambda: calendar_parts("ts")["hour"],
    "week": lambda: calendar_parts("ts")["week"],
    "month": lambda: calendar_parts("ts")["month"],
    "year": lambda: calendar_parts("ts")["year"],
    "weekday": lambda: calendar_parts("ts")["weekday"],
    "date": lambda: utc_date("ts"),
}
# Fact columns taken from the matching catalog record.
RECORD_SIDE = {"song_id": "song_id", "artist_id": "artist_id"}


def source_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("_src_")]


def public(df: DataFrame) -> DataFrame:
    """``df`` without the check-only ``_src_*`` columns."""
    return df.drop(*source_columns(df))


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays."""
    return events.where(F.col("page") == schemas.PLAY_PAGE)


def match_condition(ev: DataFrame, rec: DataFrame) -> Column:
    """Exact match of a play to a catalog record on title and artist name; NULL never matches."""
    return (ev["song"] == rec["title"]) & (ev["artist"] == rec["artist_name"])


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play, matching record) pair as a fact row, repeats multiplying rows.

    Both sides reach the join straight from their scans, so adaptive execution
    can split a very popular song over several tasks.
    """
    ev = plays(events).select("ts", "userId", "sessionId", "level", "location", "userAgent",
                              "song", "artist")
    rec = catalog.select("title", "artist_name", "song_id", "artist_id")
    j = ev.join(rec, match_condition(ev, rec), "inner")
    return j.select(
        surrogate_id().alias("songplay_id"),
        F.col("ts").alias("start_time"),
        int_text("userId").alias("user_id"),
        "level", "song_id", "artist_id",
        int_text("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        F.col("userId").alias("_src_user_id"),
        F.col("sessionId").alias("_src_session_id"),
    )


def songplay_facts(events: DataFrame, catalog: DataFrame) -> DataFrame:
    return public(songplay_rows(events, catalog))


def weighted_songplays(events: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Fact rows projected on ``columns`` with ``n``, the number of facts they stand for.

    Equal to ``songplay_facts(...).groupBy(columns).count()`` up to splitting a
    group over several rows, but plays are counted per (title, artist) before
    the join.  The catalog is not: aggregating it between its shuffle and the
    join would keep adaptive execution from splitting a very popular song.
    """
    ev_cols = [c for c in columns if c in EVENT_SIDE]
    rec_cols = [c for c in columns if c in RECORD_SIDE]
    unknown = set(columns) - set(ev_cols) - set(rec_cols)
    if unknown:
        raise ValueError(f"not songplays columns: {sorted(unknown)}")
    ev = (plays(events).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
          .select("song", "artist", *[EVENT_SIDE[c]().alias(c) for c in ev_cols])
          .groupBy("song", "artist", *ev_cols).agg(F.count(F.lit(1)).alias("_n")))
    rec = (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
           .select("title", "artist_name", *rec_cols))
    j = ev.join(rec, match_condition(ev, rec), "inner")
    return j.select(*columns, F.col("_n").alias("n"))


def weigh(songplays: DataFrame, columns: list[str]) -> DataFrame:
    """A stored fact table in the shape of :func:`weighted_songplays`.

    Calendar columns (hour, week, month, year, weekday, date) are derived from
    ``start_time`` exactly as the time dimension derives them.
    """
    parts = dict(calendar_parts("start_time"), date=utc_date("start_time"))
    cols = [parts[c].alias(c) if c in parts and c not in songplays.columns else F.col(c)
            for c in columns]
    return songplays.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def signed_in(events: DataFrame) -> DataFrame:
    """Events of signed-in users, with a time."""
    auth = F.col("auth")
    return events.where(auth.isNotNull() & (auth != schemas.LOGGED_OUT) & F.col("ts").isNotNull())


def users_latest(events: DataFrame) -> DataFrame:
    """Each user's latest signed-in state, keeping every event tied at the latest time.

    Users are grouped by the ID text as written.  The rank filter lets Spark
    keep only each task's latest rows before the shuffle (a partial window
    group limit), so a very active user does not send all their events to one
    task.
    """
    return user_rows(latest_states(signed_in(events)))


def latest_states(events: DataFrame) -> DataFrame:
    """Of each user ID text's events those at its latest time."""
    w = Window.partitionBy("userId").orderBy(F.col("ts").desc())
    return (events.select("userId", "firstName", "lastName", "gender", "level", "ts")
            .withColumn("_rank", F.rank().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def user_rows(states: DataFrame, *more: Column) -> DataFrame:
    """User dimension rows of events, with further columns of theirs."""
    return states.select(
        int_text("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "level",
        F.col("userId").alias("_src_user_id"),
        *more,
    )


def users_latest_single(events: DataFrame) -> DataFrame:
    """One row per user ID text, all attributes from one event at the latest time."""
    state = F.struct("firstName", "lastName", "gender", "level")
    g = (signed_in(events).groupBy("userId")
         .agg(F.max_by(state, "ts").alias("s")))
    return g.select(
        int_text("userId").alias("user_id"),
        F.col("s.firstName").alias("first_name"),
        F.col("s.lastName").alias("last_name"),
        F.col("s.gender").alias("gender"),
        F.col("s.level").alias("level"),
        F.col("userId").alias("_src_user_id"),
    )


def songs_dim(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) tuples of the catalog."""
    d = catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()
    return d.select(
        "song_id", "title", "artist_id",
        F.col("year").try_cast("smallint").alias("year"),
        F.col("duration").try_cast(T.DecimalType(9, 5)).alias("duration"),
        F.col("year").alias("_src_year"),
        F.col("duration").alias("_src_duration"),
    )


def artists_dim(catalog: DataFrame) -> DataFrame:
    """One row per artist ID with every attribute from a single catalog record.

    The smallest (name, location, latitude, longitude) tuple is chosen, so
    values are never mixed across records; it is an ordinary aggregate, so the
    choice is combined map-side before the shuffle.
    """
    record = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    g = catalog.groupBy("artist_id").agg(F.min(record).alias("r"))
    return g.select(
        "artist_id",
        F.col("r.artist_name").alias("name"),
        F.col("r.artist_location").alias("location"),
        F.col("r.artist_latitude").try_cast(T.DecimalType(7, 5)).alias("latitude"),
        F.col("r.artist_longitude").try_cast(T.DecimalType(8, 5)).alias("longitude"),
        F.col("r.artist_latitude").alias("_src_latitude"),
        F.col("r.artist_longitude").alias("_src_longitude"),
    )


def time_dim(events: DataFrame) -> DataFrame:
    """Each distinct event timestamp, every page included, with its calendar parts."""
    d = events.select(F.col("ts").alias("start_time")).distinct()
    parts = calendar_parts("start_time")
    return d.select("start_time", *[v.alias(k) for k, v in parts.items()])


TRANSFORMS = {
    "songplays": lambda ev, cat: songplay_rows(ev, cat),
    "users": lambda ev, cat: users_latest(ev),
    "songs": lambda ev, cat: songs_dim(cat),
    "artists": lambda ev, cat: artists_dim(cat),
    "time": lambda ev, cat: time_dim(ev),
}


# Reference SQL (DuckDB, over the typed input tables) for the star transforms.

USERS_LATEST_SQL = STAR_SQL + "SELECT user_id, first_name, last_name, gender, level FROM users"
SONGS_DIM_SQL = STAR_SQL + "SELECT song_id, title, artist_id, year, duration FROM songs"
ARTISTS_DIM_SQL = STAR_SQL + "SELECT artist_id, name, location, latitude, longitude FROM artists"
TIME_DIM_SQL = STAR_SQL + "SELECT * FROM time"
