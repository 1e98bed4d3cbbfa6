"""A warehouse kept current as song and log files arrive, in any order.

Each run stages only files that no completed run has loaded and then brings the
star tables up to date.  They always equal those of a whole load of the files so
far, without loading any of them again:

- play facts gain the new events' matches in the whole catalog, and the earlier
  events' matches among the new catalog records;
- users keep, beside each latest state, when it was seen, so a late event never
  replaces a newer one and a tie is added;
- songs, artists and times gain what they lack.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import star
from encore.plans.run_store import Run, RunStore
from encore.session import materialize_into, scratch
from encore.sources.raw_log import LOG_LOAD_ID, REPORTED, parse_log_lines
from encore.sources.raw_songs import SONG_LOAD_ID, parse_song_files

#: Users with the event each row comes from.
_USERS_SEEN = T.StructType([*schemas.USERS.fields, T.StructField("user_text", T.StringType()), T.StructField("seen_at", T.TimestampNTZType())])
_FILES = T.StructType([T.StructField("load_id", T.StringType()), T.StructField("file", T.StringType())])


class WarehouseUpdates:
    """The seven warehouse tables and the load-error report below ``root``."""

    def __init__(self, spark: SparkSession, root: str, paths: list[str]):
        self.paths = paths
        self.store = RunStore(spark, root, dict(schemas.TABLE_SCHEMAS, users=_USERS_SEEN, loaded_files=_FILES))

    def table(self, name: str) -> DataFrame:
        """A table as of the last completed run."""
        return self.store.table(name, last_run_only=name == "users").select(*schemas.TABLE_SCHEMAS[name].fieldNames())

    def run(self, song_files: DataFrame, log_lines: DataFrame, before_step: Callable[[str], None] = lambda step: None) -> dict[str, int]:
        """Load files not loaded yet; return the rows that each table gained, nothing if no file is new.

        ``song_files`` has ``path, text``, ``log_lines`` has ``file, line,
        value``, both with whole files.  ``before_step`` is called with the name
        of each table before it is written, and with "complete" at last; an
        error it raises stops the run there, and the next run does it all again.
        """
        done = self.store.table("loaded_files")
        songs = song_files.join(done.where(F.col("load_id") == SONG_LOAD_ID).select(F.col("file").alias("path")), "path", "left_anti")
        lines = log_lines.join(done.where(F.col("load_id") == LOG_LOAD_ID).select("file"), "file", "left_anti")
        run = self.store.begin()

        def write(name: str, rows: DataFrame, key: str | None = None) -> int:
            before_step(name)
            return self.store.write(run, name, rows, key)

        new_files = (songs.select(F.lit(SONG_LOAD_ID).alias("load_id"), F.col("path").alias("file"))
                     .unionByName(lines.select(F.lit(LOG_LOAD_ID).alias("load_id"), "file").distinct()))
        if not write("loaded_files", new_files):
            return {}
        earlier_events, earlier_catalog = self.store.table("event_staging"), self.store.table("song_staging")
        spark = self.store.spark
        with scratch(spark, "update-songs") as song_path, scratch(spark, "update-log") as log_path:
            parsed_songs, parsed_log = parse_song_files(songs), parse_log_lines(lines, self.paths, path=log_path)
            # Only a rejected file's first characters are reported, so only they are kept.
            parsed_songs.files = materialize_into(parsed_songs.files.withColumn("text", F.substring("text", 1, REPORTED)), song_path)
            write("song_staging", parsed_songs.records(), "id")
            write("event_staging", parsed_log.records(), "id")
            write("load_errors", parsed_songs.rejects().unionByName(parsed_log.rejects()))
        events, catalog = self.store.written(run, "event_staging"), self.store.written(run, "song_staging")
        self._update_star(run, write, earlier_events, earlier_catalog, events, catalog)
        before_step("complete")
        self.store.complete(run)
        return {name: rows for name, rows in run.rows.items() if name != "loaded_files"}

    def _update_star(self, run: Run, write, earlier_events: DataFrame, earlier_catalog: DataFrame,
                     events: DataFrame, catalog: DataFrame) -> None:
        facts = star.songplay_rows(events, earlier_catalog.unionByName(catalog))
        if run.rows["song_staging"]:
            facts = facts.unionByName(star.songplay_rows(earlier_events, catalog))
        write("songplays", facts, "songplay_id")

        seen = self.store.table("users", last_run_only=True).select(
            F.col("user_text").alias("userId"), F.col("first_name").alias("firstName"), F.col("last_name").alias("lastName"),
            "gender", "level", F.col("seen_at").alias("ts"))
        latest = star.latest_states(star.signed_in(events).select(*seen.columns).unionByName(seen))
        write("users", star.user_rows(latest, F.col("userId").alias("user_text"), F.col("ts").alias("seen_at")))

        for name, rows, key in (("songs", star.songs_dim(catalog), schemas.SONGS.fieldNames()),
                                ("artists", star.artists_dim(catalog), ["artist_id"]),
                                ("time", star.time_dim(events), ["start_time"])):
            known = self.store.table(name).select(*[F.col(c).alias(f"known_{c}") for c in key])
            write(name, rows.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in key]), "left_anti"))
