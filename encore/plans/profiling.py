"""Data-quality reports on the inputs and on what the loads will produce.

Each report answers one question a data team asks before trusting a load:
which plays will vanish, where facts fan out, which values will be cut or
will fail a cast, which records repeat, which artists disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import byte_length, epoch_millis_to_timestamp, int_text_ok, utc_date
from encore.operators import constraints, star
from encore.operators.star_sql import STAR_SQL


def _distinct_with_null(c: str):
    """Distinct values of a column, NULL counting as one value."""
    return F.count_distinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def artist_attribute_conflicts(staged_catalog: DataFrame) -> DataFrame:
    """Artist IDs whose records disagree on credit, place or coordinates."""
    g = staged_catalog.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("records"),
        _distinct_with_null("artist_name").alias("names"),
        _distinct_with_null("artist_location").alias("locations"),
        _distinct_with_null("artist_latitude").alias("latitudes"),
        _distinct_with_null("artist_longitude").alias("longitudes"))
    return g.where((F.col("names") > 1) | (F.col("locations") > 1) |
                   (F.col("latitudes") > 1) | (F.col("longitudes") > 1))


def namesake_artists(catalog: DataFrame) -> DataFrame:
    """Artist names carried by two or more artist IDs."""
    g = catalog.groupBy(F.col("artist_name").alias("name")).agg(
        F.count_distinct("artist_id").alias("artist_ids"))
    return g.where(F.col("artist_ids") > 1)


def duplicate_catalog_songs(catalog: DataFrame) -> DataFrame:
    """Song IDs in two or more records, with the number of distinct song tuples."""
    tup = F.struct("title", "artist_id", "year", "duration")
    g = catalog.groupBy("song_id").agg(F.count(F.lit(1)).alias("records"),
                                       F.count_distinct(tup).alias("distinct_tuples"))
    return g.where(F.col("records") > 1)


def repeated_log_rows(log: DataFrame) -> DataFrame:
    """How many distinct records arrive exactly c times, for every c of 2 or more."""
    # Rows are told apart by SHA-256, which is far shorter, and dealt out before they are counted, so a task
    # holds only its share of digests.  Adding zero makes -0.0 equal 0.0.
    numbers = [name for name, kind in log.dtypes if kind in ("double", "float")]
    values = [(F.col(c) + F.lit(0.0) if c in numbers else F.col(c)).alias(c) for c in schemas.LOG_COLUMNS]
    digests = log.select(F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("digest")).repartition("digest")
    per_row = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"))
    return (per_row.where(F.col("copies") >= 2)
            .groupBy("copies").agg(F.count(F.lit(1)).alias("rows")))


def overlong_text_report(tables: dict[str, DataFrame], max_bytes: int = schemas.TEXT_MAX_BYTES
                         ) -> DataFrame:
    """Text columns holding values over ``max_bytes`` UTF-8 bytes; one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        aggs = []
        for i, c in enumerate(cols):
            aggs.append(F.count(F.when(byte_length(c) > max_bytes, 1)).alias(f"l{i}"))
            aggs.append(F.max(byte_length(c)).alias(f"m{i}"))
        stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols)
                                              for x in (F.lit(c), F.col(f"l{i}"), F.col(f"m{i}"))])
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"),
                                          stacked.alias("column_name", "long_values", "max_bytes")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("long_values") > 0).select(
        "table_name", "column_name", F.col("long_values").cast("bigint"),
        F.col("max_bytes").cast("int"))


def _play_keys(events: DataFrame) -> DataFrame:
    return (star.plays(events).groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("plays")))


def _record_keys(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy("title", "artist_name").agg(F.count(F.lit(1)).alias("matches")))


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) texts of plays no catalog record matches exactly, with play counts."""
    ev, rec = _play_keys(events), _record_keys(catalog)
    return ev.join(rec, star.match_condition(ev, rec), "left_anti").select("song", "artist", "plays")


def repairable_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched plays whose texts differ from a catalog record only in case or outer spaces, with the song meant.

    One row per (song, artist) text and distinct song meant, each with all plays of that text.
    """
    def alike(text: str) -> Column:
        return F.upper(F.trim(F.col(text)))

    lost = unmatched_plays(events, catalog).withColumns({"_title": alike("song"), "_name": alike("artist")})
    meant = catalog.select(alike("title").alias("_title"), alike("artist_name").alias("_name"), "song_id", "artist_id").distinct()
    return lost.join(meant, ["_title", "_name"]).select("song", "artist", "song_id", "artist_id", "plays")


def play_match_fanout(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays by the number of catalog records they match; facts = plays times matches."""
    ev, rec = _play_keys(events), _record_keys(catalog)
    j = ev.join(rec, star.match_condition(ev, rec), "inner")
    return j.groupBy("matches").agg(F.sum("plays").alias("plays"),
                                    F.sum(F.col("plays") * F.col("matches")).alias("facts"))


def user_id_cast_check(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """User ID texts that cannot become integers on events feeding songplays or users."""
    bad = events.where(~int_text_ok("userId") | F.col("userId").isNull())
    keys = _record_keys(catalog).select("title", "artist_name", F.lit(True).alias("_matched"))
    # Events without a song match nothing; kept out of the join, they cannot gather under one NULL key.
    has_song = F.col("song").isNotNull() & F.col("artist").isNotNull()
    played = bad.where(has_song)
    j = (played.join(keys, star.match_condition(played, keys), "left").select(*bad.columns, "_matched")
         .unionByName(bad.where(~has_song).withColumn("_matched", F.lit(None).cast("boolean"))))
    auth = F.col("auth")
    feeds_users = auth.isNotNull() & (auth != schemas.LOGGED_OUT)
    feeds_plays = (F.col("page") == schemas.PLAY_PAGE) & F.col("_matched").isNotNull()
    return (j.where(F.coalesce(feeds_users, F.lit(False)) | F.coalesce(feeds_plays, F.lit(False)))
            .groupBy("userId").agg(F.count(F.lit(1)).alias("events")))


def page_counts(log: DataFrame) -> DataFrame:
    user = F.when(F.col("userId") != "", F.col("userId"))
    return log.groupBy("page", "auth").agg(F.count(F.lit(1)).alias("events"),
                                           F.count_distinct(user).alias("users"))


# Pages that complete a change of subscription.
UPGRADE_PAGE = "Submit Upgrade"
DOWNGRADE_PAGE = "Submit Downgrade"
CANCEL_PAGE = "Cancellation Confirmation"


def subscription_changes_daily(log: DataFrame) -> DataFrame:
    """Per UTC date: completed upgrades, downgrades and cancellations, and the users making them."""
    page = F.col("page")
    changes = log.where(page.isin(UPGRADE_PAGE, DOWNGRADE_PAGE, CANCEL_PAGE))
    day = utc_date(epoch_millis_to_timestamp("ts")).alias("day")

    def count_of(p):
        return F.count(F.when(page == p, 1))

    return changes.groupBy(day).agg(
        count_of(UPGRADE_PAGE).alias("upgrades"),
        count_of(DOWNGRADE_PAGE).alias("downgrades"),
        count_of(CANCEL_PAGE).alias("cancellations"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))


def plays_per_session_histogram(log: DataFrame) -> DataFrame:
    """How many sessions hold each number of plays, sessions without plays included."""
    per_session = log.groupBy("sessionId").agg(
        F.count(F.when(F.col("page") == schemas.PLAY_PAGE, 1)).alias("plays"))
    return per_session.groupBy("plays").agg(F.count(F.lit(1)).alias("sessions"))


def late_log_lines(records_with_file: DataFrame) -> DataFrame:
    """Raw log files holding records whose event day precedes the file's day."""
    file_day = F.to_date(F.regexp_extract("file", r"(\d{4}-\d{2}-\d{2})-events", 1))
    lag = F.datediff(file_day, utc_date("ts"))
    late = records_with_file.select("file", lag.alias("lag")).where(F.col("lag") > 0)
    return late.groupBy("file").agg(F.count(F.lit(1)).alias("late_records"),
                                    F.max("lag").cast("int").alias("max_lag_days"))


def level_transitions(events: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Each change of a user's tier, between consecutive distinct (ts, level) pairs.

    Ordering all of a very active user's events in one task would not scale,
    so pairs are ordered within (user, time bucket) groups, and the pair before
    each bucket's first pair is looked up from the previous non-empty bucket's
    last pair, an aggregate with one row per user and bucket.
    """
    auth = F.col("auth")
    pairs = (events.where((F.col("userId") != "") & auth.isNotNull() &
                          (auth != schemas.LOGGED_OUT) & F.col("ts").isNotNull())
             .select("userId", "ts", "level").distinct()
             .withColumn("_b", F.date_trunc(_unit(bucket), "ts")))
    order = [F.col("ts").asc(), F.col("level").asc_nulls_first()]
    inner = Window.partitionBy("userId", "_b").orderBy(*order)
    pairs = pairs.withColumn("_prev", F.lag("level").over(inner)) \
                 .withColumn("_pos", F.row_number().over(inner))
    last = (pairs.groupBy("userId", "_b")
            .agg(F.max_by("level", F.struct(*[F.col("ts"), F.col("level")])).alias("_last")))
    across = Window.partitionBy("userId").orderBy("_b")
    last = last.withColumn("_before", F.lag("_last").over(across)).select("userId", "_b", "_before")
    firsts = pairs.where(F.col("_pos") == 1).join(last, ["userId", "_b"]) \
                  .select("userId", "ts", "level", F.col("_before").alias("_prev"))
    rest = pairs.where(F.col("_pos") > 1).select("userId", "ts", "level", "_prev")
    allp = firsts.unionByName(rest)
    changed = allp.where(F.col("_prev").isNotNull() & ~F.col("level").eqNullSafe(F.col("_prev")))
    return changed.select("userId", F.col("ts").alias("changed_at"),
                          F.col("_prev").alias("from_level"), F.col("level").alias("to_level"))


def _unit(bucket: str) -> str:
    units = {"1 hour": "hour", "1 day": "day", "1 week": "week"}
    if bucket not in units:
        raise ValueError(f"bucket must be one of {sorted(units)}")
    return units[bucket]


def required_columns_check(frames: dict[str, DataFrame]) -> DataFrame:
    """NULLs per required star column, bad conversions counted as NULL."""
    return constraints.violation_counts(frames, "required").withColumnRenamed("n", "null_rows") \
        .select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def type_fit_check(frames: dict[str, DataFrame]) -> DataFrame:
    """Values that do not fit their star column's type, per checked column."""
    return constraints.violation_counts(frames, "fit").withColumnRenamed("n", "bad_rows") \
        .select("table_name", "column_name", F.col("bad_rows").cast("bigint"))


def star_integrity_check(songplays: DataFrame, songs: DataFrame, artists: DataFrame,
                         time: DataFrame) -> DataFrame:
    """Invariants of a loaded star: unique fact keys, one row per artist, facts find dimensions."""
    def dupes(df, key):
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
        return g.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("violations"))

    def missing(col, dim, key):
        keys = dim.select(F.col(key).alias("_k")).distinct()
        m = songplays.join(keys, songplays[col] == keys["_k"], "left_anti")
        return m.agg(F.count(F.lit(1)).alias("violations"))

    checks = [
        ("songplay_id_unique", dupes(songplays, "songplay_id")),
        ("artist_one_row", dupes(artists, "artist_id")),
        ("fact_time_in_time", missing("start_time", time, "start_time")),
        ("fact_song_in_songs", missing("song_id", songs, "song_id")),
        ("fact_artist_in_artists", missing("artist_id", artists, "artist_id")),
    ]
    out = None
    for name, df in checks:
        part = df.select(F.lit(name).alias("check"), F.col("violations").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB, over the typed input tables), one statement per report.
def _nulls_as_value(c: str) -> str:
    return f"(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END))::BIGINT"


ARTIST_ATTRIBUTE_CONFLICTS_SQL = STAR_SQL + (
    "SELECT * FROM (SELECT artist_id, count(*)::BIGINT AS records, "
    f"{_nulls_as_value('artist_name')} AS names, {_nulls_as_value('artist_location')} AS locations, "
    f"{_nulls_as_value('artist_latitude')} AS latitudes, "
    f"{_nulls_as_value('artist_longitude')} AS longitudes FROM cat GROUP BY artist_id) g "
    "WHERE names > 1 OR locations > 1 OR latitudes > 1 OR longitudes > 1")
NAMESAKE_ARTISTS_SQL = (
    "SELECT artist_name AS name, count(DISTINCT artist_id)::BIGINT AS artist_ids "
    "FROM song_catalog GROUP BY artist_name HAVING count(DISTINCT artist_id) > 1")
DUPLICATE_CATALOG_SONGS_SQL = (
    "SELECT song_id, count(*)::BIGINT AS records, "
    "count(DISTINCT struct_pack(t := title, a := artist_id, y := year, d := duration))::BIGINT "
    "AS distinct_tuples FROM song_catalog GROUP BY song_id HAVING count(*) > 1")
REPEATED_LOG_ROWS_SQL = (
    "SELECT copies, count(*)::BIGINT AS rows FROM (SELECT count(*)::BIGINT AS copies "
    f"FROM listen_log GROUP BY {', '.join(schemas.LOG_COLUMNS)}) g WHERE copies >= 2 GROUP BY copies")
_LOG_TEXT = ["artist", "auth", "firstName", "gender", "lastName", "level", "location", "method",
             "page", "song", "userAgent", "userId"]
_CATALOG_TEXT = ["song_id", "title", "artist_name", "artist_id", "artist_location"]
OVERLONG_TEXT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE strlen({c}) > {schemas.TEXT_MAX_BYTES})::BIGINT AS long_values, "
    f"max(strlen({c}))::INT AS max_bytes FROM {t}) x WHERE long_values > 0"
    for t, cols in (("listen_log", _LOG_TEXT), ("song_catalog", _CATALOG_TEXT)) for c in cols)
UNMATCHED_PLAYS_SQL = STAR_SQL + (
    f"SELECT song, artist, count(*)::BIGINT AS plays FROM ev WHERE page = '{schemas.PLAY_PAGE}' "
    "AND NOT EXISTS (SELECT 1 FROM cat WHERE cat.title = ev.song AND cat.artist_name = ev.artist) "
    "GROUP BY song, artist")
REPAIRABLE_PLAYS_SQL = UNMATCHED_PLAYS_SQL.replace("SELECT song, artist, count(*)", ", lost AS (SELECT song, artist, count(*)") + (
    ") SELECT DISTINCT lost.song, lost.artist, cat.song_id, cat.artist_id, lost.plays FROM lost JOIN cat "
    "ON upper(trim(lost.song, ' ')) = upper(trim(cat.title, ' ')) AND upper(trim(lost.artist, ' ')) = upper(trim(cat.artist_name, ' '))")
PLAY_MATCH_FANOUT_SQL = STAR_SQL + (
    "SELECT m AS matches, count(*)::BIGINT AS plays, (count(*) * m)::BIGINT AS facts FROM ev "
    "JOIN (SELECT title, artist_name, count(*)::BIGINT AS m FROM cat GROUP BY 1, 2) k "
    f"ON ev.song = k.title AND ev.artist = k.artist_name WHERE ev.page = '{schemas.PLAY_PAGE}' "
    "GROUP BY m")
USER_ID_CAST_CHECK_SQL = STAR_SQL + (
    "SELECT userId, count(*)::BIGINT AS events FROM ev WHERE "
    "(userId IS NULL OR NOT regexp_full_match(userId, '-?[0-9]+') "
    " OR TRY_CAST(userId AS INTEGER) IS NULL) AND ("
    f" (auth IS NOT NULL AND auth <> '{schemas.LOGGED_OUT}') OR (page = '{schemas.PLAY_PAGE}' AND "
    " EXISTS (SELECT 1 FROM cat WHERE cat.title = ev.song AND cat.artist_name = ev.artist))) "
    "GROUP BY userId")
PAGE_COUNTS_SQL = (
    "SELECT page, auth, count(*)::BIGINT AS events, "
    "count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS users "
    "FROM listen_log GROUP BY page, auth")
SUBSCRIPTION_CHANGES_DAILY_SQL = (
    "SELECT make_timestamp(ts * 1000)::DATE AS day, "
    f"count(*) FILTER (WHERE page = '{UPGRADE_PAGE}')::BIGINT AS upgrades, "
    f"count(*) FILTER (WHERE page = '{DOWNGRADE_PAGE}')::BIGINT AS downgrades, "
    f"count(*) FILTER (WHERE page = '{CANCEL_PAGE}')::BIGINT AS cancellations, "
    "count(DISTINCT CASE WHEN userId <> '' THEN userId END)::BIGINT AS users FROM listen_log "
    f"WHERE page IN ('{UPGRADE_PAGE}', '{DOWNGRADE_PAGE}', '{CANCEL_PAGE}') GROUP BY 1")
PLAYS_PER_SESSION_HISTOGRAM_SQL = (
    "SELECT plays, count(*)::BIGINT AS sessions FROM (SELECT sessionId, "
    f"count(*) FILTER (WHERE page = '{schemas.PLAY_PAGE}')::BIGINT AS plays FROM listen_log "
    "GROUP BY sessionId) s GROUP BY plays")
LEVEL_TRANSITIONS_SQL = STAR_SQL + (
    "SELECT userId, ts AS changed_at, prev AS from_level, level AS to_level FROM ("
    " SELECT userId, ts, level, lag(level) OVER (PARTITION BY userId ORDER BY ts, level NULLS FIRST)"
    " AS prev FROM (SELECT DISTINCT userId, ts, level FROM ev WHERE userId <> '' AND "
    f" auth IS NOT NULL AND auth <> '{schemas.LOGGED_OUT}' AND ts IS NOT NULL) d) l "
    "WHERE prev IS NOT NULL AND level IS DISTINCT FROM prev")


def _violations(rows: list[tuple[str, str, str, str]], name: str) -> str:
    parts = [f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
             f"count(*) FILTER (WHERE {cond})::BIGINT AS {name} FROM {src}"
             for t, c, src, cond in rows]
    return STAR_SQL + " UNION ALL ".join(parts)


REQUIRED_COLUMNS_CHECK_SQL = _violations([
    ("songplays", "songplay_id", "sp", "false"),
    ("songplays", "start_time", "sp", "start_time IS NULL"),
    ("songplays", "user_id", "sp", "user_id IS NULL"),
    ("songplays", "song_id", "sp", "song_id IS NULL"),
    ("songplays", "artist_id", "sp", "artist_id IS NULL"),
    ("users", "user_id", "users", "user_id IS NULL"),
    ("songs", "song_id", "songs", "song_id IS NULL"),
    ("artists", "artist_id", "artists", "artist_id IS NULL"),
    ("time", "start_time", "time", "start_time IS NULL"),
], "null_rows")
_BAD_INT = ("{c} IS NOT NULL AND (NOT regexp_full_match({c}, '-?[0-9]+') "
            "OR TRY_CAST({c} AS INTEGER) IS NULL)")
TYPE_FIT_CHECK_SQL = _violations([
    ("songplays", "level", "sp", "length(level) > 4"),
    ("songplays", "song_id", "sp", "length(song_id) > 18"),
    ("songplays", "artist_id", "sp", "length(artist_id) > 18"),
    ("songplays", "user_id", "sp", _BAD_INT.format(c="src_user_id")),
    ("songplays", "session_id", "sp", _BAD_INT.format(c="src_session_id")),
    ("users", "level", "users", "length(level) > 4"),
    ("users", "user_id", "users", _BAD_INT.format(c="src_user_id")),
    ("songs", "song_id", "songs", "length(song_id) > 18"),
    ("songs", "year", "songs", "src_year IS NOT NULL AND TRY_CAST(src_year AS SMALLINT) IS NULL"),
    ("songs", "duration", "songs",
     "src_duration IS NOT NULL AND TRY_CAST(src_duration AS DECIMAL(9,5)) IS NULL"),
    ("artists", "artist_id", "artists", "length(artist_id) > 18"),
    ("artists", "latitude", "artists",
     "src_latitude IS NOT NULL AND TRY_CAST(src_latitude AS DECIMAL(7,5)) IS NULL"),
    ("artists", "longitude", "artists",
     "src_longitude IS NOT NULL AND TRY_CAST(src_longitude AS DECIMAL(8,5)) IS NULL"),
], "bad_rows")
# Generated keys are unique by construction, so that check is stated as 0.
STAR_INTEGRITY_CHECK_SQL = STAR_SQL + (
    "SELECT 'songplay_id_unique' AS \"check\", 0::BIGINT AS violations UNION ALL "
    "SELECT 'artist_one_row', coalesce(sum(c), 0)::BIGINT FROM (SELECT count(*) AS c FROM artists "
    " GROUP BY artist_id HAVING count(*) > 1) d UNION ALL "
    "SELECT 'fact_time_in_time', count(*)::BIGINT FROM sp WHERE NOT EXISTS "
    " (SELECT 1 FROM time WHERE time.start_time = sp.start_time) UNION ALL "
    "SELECT 'fact_song_in_songs', count(*)::BIGINT FROM sp WHERE NOT EXISTS "
    " (SELECT 1 FROM songs WHERE songs.song_id = sp.song_id) UNION ALL "
    "SELECT 'fact_artist_in_artists', count(*)::BIGINT FROM sp WHERE NOT EXISTS "
    " (SELECT 1 FROM artists WHERE artists.artist_id = sp.artist_id)")
