"""Ready-to-run jobs: each takes a session and the folder holding the input
tables and returns its result as a DataFrame.

Jobs that build a table write it into a fresh warehouse below the shared
folder (``spark.checkpoint.dir``) and return the stored table; the others
return a lazy DataFrame for the caller to act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import star
from encore.plans import analytics, approximate, histories, loads, open_sessions, profiling, recommendations
from encore.plans.catalog_copy import CatalogCopy
from encore.plans.incremental import IncrementalLogLoad
from encore.plans.named import run_named_query as _run_named
from encore.plans.warehouse_updates import WarehouseUpdates
from encore.session import fresh_path
from encore.sources.raw_log import parse_log_lines, read_paths, select_day
from encore.sources.raw_songs import select_prefix
from encore.sources.tables import read_table
from encore.sources.typed import stage_listen_log as _stage_log
from encore.sources.typed import stage_song_catalog as _stage_catalog
from encore.warehouse import Warehouse


# ---------------------------------------------------------------- inputs

def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    """The typed activity log."""
    return read_table(spark, folder, "listen_log")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The typed song catalog."""
    return read_table(spark, folder, "song_catalog")


def staged(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged events and staged catalog records of the typed tables (lazy)."""
    return _stage_log(listen_log(spark, folder)), _stage_catalog(song_catalog(spark, folder))


def staged_plays(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Staged play events and staged catalog records (lazy).

    The play filter is applied to the raw log so it reaches the Parquet scan;
    it selects the same rows after staging, because the page value it tests
    is far shorter than the staging width and so is never cut.
    """
    log = listen_log(spark, folder).where(F.col("page") == schemas.PLAY_PAGE)
    return _stage_log(log), _stage_catalog(song_catalog(spark, folder))


def raw_inputs(spark: SparkSession, folder: str):
    """Raw song files, raw log lines and the checked path list of the log."""
    paths = read_paths(read_table(spark, folder, "log_jsonpaths"))
    return read_table(spark, folder, "song_files"), read_table(spark, folder, "log_lines"), paths


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The star and staging tables built lazily from the typed tables."""
    ev, cat = staged(spark, folder)
    return {
        "event_staging": ev, "song_staging": cat,
        "songplays": star.songplay_facts(*staged_plays(spark, folder)),
        "users": star.public(star.users_latest(ev)),
        "songs": star.public(star.songs_dim(cat)),
        "artists": star.public(star.artists_dim(cat)),
        "time": star.time_dim(ev),
    }


def plays(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Play facts of the typed tables projected on ``columns``, with their multiplicity ``n``."""
    ev, cat = staged_plays(spark, folder)
    return star.weighted_songplays(ev, cat, columns)



# ---------------------------------------------------------------- staging

def stage_listen_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed activity-log records written to event staging."""
    wh = Warehouse.fresh(spark, "stage_listen_log")
    wh.append("event_staging", _stage_log(listen_log(spark, folder)))
    return wh.table("event_staging")


def stage_song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog records written to song staging, decimals as whole numbers."""
    wh = Warehouse.fresh(spark, "stage_song_catalog")
    wh.append("song_staging", _stage_catalog(song_catalog(spark, folder)))
    return wh.table("song_staging")


def stage_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines into event staging through the path list; bad lines quarantined."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "stage_log_lines")
    loads.stage_log_lines(wh, lines, paths)
    return wh.table("event_staging")


def stage_log_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines loaded all-or-nothing: the first bad line aborts the load, naming its file
    and line.
    """
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "stage_log_strict")
    loads.stage_log_lines(wh, lines, paths, strict=True)
    return wh.table("event_staging")


def stage_song_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw song files into song staging by key name; files that cannot load go to the error
    report.
    """
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "stage_song_files")
    loads.stage_song_files(wh, files)
    return wh.table("song_staging")


def stage_songs_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Raw song files loaded all-or-nothing: the first bad file aborts the load, naming it."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "stage_songs_strict")
    loads.stage_song_files(wh, files, strict=True)
    return wh.table("song_staging")


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw log line and song file the loads reject, written as a table."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "load_error_report")
    loads.report_errors(wh, files, lines, paths)
    return wh.table("load_errors")


def day_subset_events(spark: SparkSession, folder: str, day: str = "2026-11-01") -> DataFrame:
    """One arrival day's raw log files staged alone, selected by file-name prefix, for a quick
    test load.
    """
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "day_subset_events")
    loads.stage_log_lines(wh, select_day(lines, day), paths)
    return wh.table("event_staging")


def prefix_subset_songs(spark: SparkSession, folder: str, prefix: str = "song_data/A") -> DataFrame:
    """Only the raw song files under one path prefix staged, for a quick test load."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "prefix_subset_songs")
    loads.stage_song_files(wh, select_prefix(files, prefix))
    return wh.table("song_staging")


# ---------------------------------------------------------------- star tables

def _write_one(spark, folder, table: str, build) -> DataFrame:
    ev, cat = staged(spark, folder)
    wh = Warehouse.fresh(spark, table)
    wh.append(table, build(ev, cat))
    return wh.table(table)


def songplay_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The play fact table: every play paired with every catalog record of its title and artist
    name.
    """
    ev, cat = staged_plays(spark, folder)
    wh = Warehouse.fresh(spark, "songplays")
    wh.append("songplays", star.songplay_rows(ev, cat))
    return wh.table("songplays")


def users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension: each user ID text's latest signed-in state, every tie kept."""
    return _write_one(spark, folder, "users", star.TRANSFORMS["users"])


def users_latest_single(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension with one row per user ID text, one event's attributes at its latest
    time.
    """
    return _write_one(spark, folder, "users", lambda ev, cat: star.users_latest_single(ev))


def songs_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The song dimension: distinct song tuples of the catalog."""
    return _write_one(spark, folder, "songs", star.TRANSFORMS["songs"])


def artists_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The artist dimension: one row per artist ID, all attributes from one catalog record."""
    return _write_one(spark, folder, "artists", star.TRANSFORMS["artists"])


def time_dim(spark: SparkSession, folder: str) -> DataFrame:
    """The time dimension: each distinct event timestamp with its calendar parts."""
    return _write_one(spark, folder, "time", star.TRANSFORMS["time"])


def insert_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store both staging tables, then append the five star tables from them."""
    ev, cat = staged(spark, folder)
    wh = Warehouse.fresh(spark, "insert_star_tables")
    wh.append("event_staging", ev)
    wh.append("song_staging", cat)
    return loads.counts_frame(spark, loads.insert_star_tables(wh))


def append_songplays_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Play facts appended one UTC date at a time, keys of each batch above all earlier keys."""
    ev, cat = staged(spark, folder)
    wh = Warehouse.fresh(spark, "append_songplays")
    wh.append("event_staging", ev)
    wh.append("song_staging", cat)
    loads.append_songplays_by_day(wh)
    return wh.table("songplays")


# ---------------------------------------------------------------- whole loads

def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw song files and log lines to staging, then all five star tables; rows each table
    gained.
    """
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "full_load")
    return loads.counts_frame(spark, loads.full_load(wh, files, lines, paths))


def subset_load(spark: SparkSession, folder: str, day: str = "2026-11-01",
                prefix: str = "song_data/A") -> DataFrame:
    """The whole load over one arrival day of log files and one prefix of song files."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "subset_load")
    return loads.counts_frame(spark, loads.subset_load(wh, files, lines, paths, day, prefix))


def overwrite_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reset every table, then the whole load; each table's total rows afterwards."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "overwrite_load")
    return loads.counts_frame(spark, loads.overwrite_load(wh, files, lines, paths))


def repeated_append_load(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load run twice without a reset; totals show how appends multiply rows."""
    files, lines, paths = raw_inputs(spark, folder)
    wh = Warehouse.fresh(spark, "repeated_append_load")
    return loads.counts_frame(spark, loads.repeated_append_load(wh, files, lines, paths))


def incremental_log_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed the raw log in arrival-month batches of whole files, with a rerun of each.

    The second pass over every batch finds no new files and adds nothing.
    """
    files, lines, paths = raw_inputs(spark, folder)
    loader = IncrementalLogLoad(spark, fresh_path(spark, "incremental_log_load"), paths)
    month = F.regexp_extract("file", r"^(log_data/\d{4}/\d{2}/)", 1)
    # One row per arrival month: a small, bounded list.
    prefixes = [r[0] for r in lines.select(month.alias("m")).distinct().orderBy("m").collect()]
    for p in prefixes:
        batch = lines.where(F.col("file").startswith(p))
        loader.run(batch)
        loader.run(batch)
    return loader.staged()


def catalog_compaction(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Raw song files compacted batch by batch; song staging is filled from the copy, which is returned."""
    files = read_table(spark, folder, "song_files")
    copy = CatalogCopy(spark, fresh_path(spark, "catalog_compaction"))
    for batch in range(batches):
        copy.add(files.where(F.pmod(F.xxhash64("path"), F.lit(batches)) <= batch))  # each batch holds the ones before
    copy.fill_staging(Warehouse.fresh(spark, "catalog_compaction"))
    return copy.songs()


def incremental_warehouse_load(spark: SparkSession, folder: str, batches: int = 2) -> DataFrame:
    """Song and log files arriving in batches, each run bringing the whole warehouse up to date.

    Files are dealt to batches without regard to their dates, so log events come
    late and songs come after their plays.  Returns the play facts.
    """
    files, lines, paths = raw_inputs(spark, folder)
    warehouse = WarehouseUpdates(spark, fresh_path(spark, "incremental_warehouse_load"), paths)
    for batch in range(batches):
        warehouse.run(*[df.where(F.pmod(F.xxhash64(name), F.lit(batches)) == batch) for df, name in ((files, "path"), (lines, "file"))])
    return warehouse.table("songplays")


# ---------------------------------------------------------------- analytics

def sample_plays(spark: SparkSession, folder: str) -> DataFrame:
    """A handful of play facts: time, user, tier and place."""
    return analytics.first_matching_plays(*staged_plays(spark, folder))


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played (song title, artist name) pairs."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["song_id", "artist_id"])
    return analytics.top_songs(p, star.public(star.songs_dim(cat)),
                               star.public(star.artists_dim(cat)))


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played artist names; artist IDs sharing a name merge."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["artist_id"])
    return analytics.top_artists(p, star.public(star.artists_dim(cat)))


def top_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """The five listener names with the most plays; users sharing a name merge."""
    ev, _ = staged(spark, folder)
    p = plays(spark, folder, ["user_id"])
    return analytics.top_listeners(p, star.public(star.users_latest(ev)))


def users_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """User-dimension rows per subscription tier."""
    ev, _ = staged(spark, folder)
    return analytics.users_per_level(star.public(star.users_latest(ev)))


def run_named_query(spark: SparkSession, folder: str, query: str | int = "top_songs",
                    limit: int | None = None) -> DataFrame:
    """A registered report by name or number, or SQL text over the star tables, optionally
    limited.
    """
    return _run_named(spark, star_tables(spark, folder), query, limit)


def avg_plays_per_user_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, listeners and plays per listener in each tier."""
    return analytics.avg_plays_per_user_by_level(plays(spark, folder, ["level", "user_id"]))


def top_songs_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs within each tier."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["level", "song_id", "artist_id"])
    return analytics.top_songs_per_level(p, star.public(star.songs_dim(cat)),
                                         star.public(star.artists_dim(cat)))


def plays_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and distinct listeners per hour of day."""
    return analytics.plays_per_hour(plays(spark, folder, ["hour", "user_id"]))


def hourly_plays_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per hour of day and tier."""
    return analytics.hourly_plays_by_level(plays(spark, folder, ["hour", "level", "user_id"]))


def plays_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays against weekends: plays, listeners, active dates and plays per date."""
    return analytics.plays_by_weekday(plays(spark, folder, ["weekday", "date", "user_id"]))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays, listeners and paying listeners."""
    return analytics.daily_active_users(plays(spark, folder, ["date", "user_id", "level"]))


def user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: plays, sessions, active days, first and last play."""
    return analytics.user_activity(
        plays(spark, folder, ["user_id", "session_id", "date", "start_time"]))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and user: plays, distinct songs, first and last play."""
    return analytics.session_summary(
        plays(spark, folder, ["session_id", "user_id", "start_time", "song_id"]))


def top_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten places with the most plays, with their listeners."""
    return analytics.top_locations(plays(spark, folder, ["location", "user_id"]))


def plays_by_user_agent(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners per client browser string."""
    return analytics.plays_by_user_agent(plays(spark, folder, ["user_agent", "user_id"]))


def monthly_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played artist names in each calendar month."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["year", "month", "artist_id"])
    return analytics.monthly_top_artists(p, star.public(star.artists_dim(cat)))


def weekly_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played songs in each ISO week of the calendar year."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["year", "week", "song_id", "artist_id"])
    return analytics.weekly_top_songs(p, star.public(star.songs_dim(cat)),
                                      star.public(star.artists_dim(cat)))


def songs_never_played(spark: SparkSession, folder: str) -> DataFrame:
    """Song-dimension rows no play matched."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["song_id"])
    return analytics.songs_never_played(star.public(star.songs_dim(cat)), p)


def artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist ID, without merging namesakes: plays, listeners, songs and paid plays."""
    return analytics.artist_listeners(
        plays(spark, folder, ["artist_id", "user_id", "song_id", "level"]))


def plays_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by the release decade of the played song."""
    ev, cat = staged_plays(spark, folder)
    p = star.weighted_songplays(ev, cat, ["song_id", "user_id"])
    return analytics.plays_by_release_decade(p, star.public(star.songs_dim(cat)))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of listeners by the week of their first play."""
    return analytics.listener_retention(plays(spark, folder, ["user_id", "date"]))


def plays_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by listener gender and play tier."""
    ev, _ = staged(spark, folder)
    p = plays(spark, folder, ["user_id", "level"])
    return analytics.plays_by_gender(p, star.public(star.users_latest(ev)))


# ---------------------------------------------------------------- profiling

def artist_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Artist IDs whose catalog records disagree on credit, place or coordinates."""
    return profiling.artist_attribute_conflicts(_stage_catalog(song_catalog(spark, folder)))


def namesake_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artist names carried by several artist IDs, which the name rankings merge."""
    return profiling.namesake_artists(song_catalog(spark, folder))


def duplicate_catalog_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Song IDs in several catalog records, with the distinct tuples they give."""
    return profiling.duplicate_catalog_songs(song_catalog(spark, folder))


def repeated_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """How many log records arrive exactly c times, for each c of 2 or more."""
    return profiling.repeated_log_rows(listen_log(spark, folder))


def overlong_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns of the inputs holding values the loads will cut at 256 bytes."""
    return profiling.overlong_text_report({"listen_log": listen_log(spark, folder),
                                           "song_catalog": song_catalog(spark, folder)})


def unmatched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays no catalog record matches exactly, by song and artist text."""
    ev, cat = staged_plays(spark, folder)
    return profiling.unmatched_plays(ev, cat)


def repairable_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Unmatched plays that would match but for case or outer spaces, with the songs they mean."""
    return profiling.repairable_plays(*staged_plays(spark, folder))


def users_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's tiers as dated periods, written as a table."""
    ev, _ = staged(spark, folder)
    wh = Warehouse.fresh(spark, "users_history")
    wh.create(["users_history"])
    wh.append("users_history", histories.users_history(ev))
    return wh.table("users_history")


def session_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's idle time between consecutive sessions."""
    return histories.session_gaps(listen_log(spark, folder))


def peak_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions open in each hour, and the most open at one time."""
    return open_sessions.peak_open_sessions(listen_log(spark, folder))


def recommend_songs(spark: SparkSession, folder: str, before: str = "2026-12-01") -> DataFrame:
    """Ten songs for every listener that they have not played yet, learned from all plays before a date."""
    ev, cat = staged_plays(spark, folder)
    ev = ev.where(F.col("ts") < F.lit(before).cast("timestamp_ntz"))
    return recommendations.recommend_songs(star.weighted_songplays(ev, cat, ["user_id", "song_id"]))


def play_match_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by the number of catalog records they match: where fact fan-out comes from."""
    ev, cat = staged_plays(spark, folder)
    return profiling.play_match_fanout(ev, cat)


def user_id_cast_check(spark: SparkSession, folder: str) -> DataFrame:
    """User ID texts that cannot become integers on events feeding the star tables."""
    ev, cat = staged(spark, folder)
    return profiling.user_id_cast_check(ev, cat)


def page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Log activity per page and sign-in state, with distinct users."""
    return profiling.page_counts(listen_log(spark, folder))


def subscription_changes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Completed upgrades, downgrades and cancellations per day."""
    return profiling.subscription_changes_daily(listen_log(spark, folder))


def plays_per_session_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of sessions holding each number of plays."""
    return profiling.plays_per_session_histogram(listen_log(spark, folder))


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a user's tier, with when it happened."""
    ev, _ = staged(spark, folder)
    return profiling.level_transitions(ev)


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log files holding records of earlier days than the file's own."""
    files, lines, paths = raw_inputs(spark, folder)
    return profiling.late_log_lines(parse_log_lines(lines, paths).records(keep_source=True))


def _star_rows(spark, folder) -> dict[str, DataFrame]:
    ev, cat = staged(spark, folder)
    return {name: build(ev, cat) for name, build in star.TRANSFORMS.items()}


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per required star column in what the transforms would write."""
    return profiling.required_columns_check(_star_rows(spark, folder))


def type_fit_check(spark: SparkSession, folder: str) -> DataFrame:
    """Values that do not fit their star column type in what the transforms would write."""
    return profiling.type_fit_check(_star_rows(spark, folder))


def star_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star tables from the typed inputs, store them, and check their invariants."""
    ev, cat = staged(spark, folder)
    wh = Warehouse.fresh(spark, "star_integrity_check")
    wh.append("event_staging", ev)
    wh.append("song_staging", cat)
    loads.insert_star_tables(wh)
    return profiling.star_integrity_check(wh.table("songplays"), wh.table("songs"),
                                          wh.table("artists"), wh.table("time"))


# ---------------------------------------------------------------- approximate

def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per day, from a mergeable sketch."""
    return approximate.approx_daily_listeners(listen_log(spark, folder))


def approx_distinct_users_per_level(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users seen at each tier."""
    return approximate.approx_distinct_users_per_level(listen_log(spark, folder))


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per session."""
    return approximate.approx_session_length_quantiles(listen_log(spark, folder))


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The most played (song, artist) texts of the log with their play counts."""
    return approximate.approx_top_songs(listen_log(spark, folder))
