"""What happened to each user over time: tier periods and the gaps between sessions.

A very active user's rows are ordered day by day, so they spread over tasks.
What a day needs to know of the days before or after comes from one row per user
and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import epoch_millis_to_timestamp, int_text
from encore.operators import star
from encore.operators.constraints import enforce

DAY_MS = 86_400_000


def users_history(events: DataFrame) -> DataFrame:
    """The periods in which each user had one tier, from staged events of signed-in users.

    A period lasts from the first event with its tier to the first with another
    one; the last has no end.  Of events at one time the tier that sorts first
    counts first.  Names and gender are those of an event at the period's end.
    Reading the result fails on a user ID that is no integer and on a tier of over
    4 characters.
    """
    state = F.struct("first_name", "last_name", "gender")
    seen = (enforce(star.user_rows(star.signed_in(events), F.col("ts")), "users")
            .groupBy("user_id", "ts", "level").agg(F.min(state).alias("state")).withColumn("day", F.to_date("ts")))
    level, order = F.struct("level"), F.struct("ts", "level")
    days = seen.groupBy("user_id", "day").agg(F.min(order).alias("first"), F.max(order).alias("last"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.select("user_id", "day", F.lag(F.struct("last.level")).over(by_day).alias("earlier"),
                       F.lead(F.struct("first.level")).over(by_day).alias("later"))
    within = Window.partitionBy("user_id", "day").orderBy("ts", "level")
    seen = seen.withColumns({"before": F.lag(level).over(within), "after": F.lead(level).over(within)}).join(days, ["user_id", "day"])
    starts = ~F.coalesce("before", "earlier").eqNullSafe(level)
    ends = ~F.coalesce("after", "later").eqNullSafe(level)
    # From here on there are at most two rows per period: its first event and its last.
    edges = seen.select("user_id", "ts", "level", "state", starts.alias("starts"), ends.alias("ends")).where("starts or ends")
    along = Window.partitionBy("user_id").orderBy("ts", "level")
    own_end = F.when(F.col("ends"), F.col("state")).otherwise(F.lead("state").over(along))
    next_start = F.when(F.col("ends"), F.lead("ts").over(along)).otherwise(F.lead("ts", 2).over(along))
    return (edges.select("user_id", own_end.alias("state"), "level", F.col("ts").alias("valid_from"), next_start.alias("valid_to"), "starts")
            .where("starts").select("user_id", "state.*", "level", "valid_from", "valid_to"))


def _of_users(log: DataFrame) -> DataFrame:
    """Log rows of users who are signed in, with ``user_id``; fails on an ID that is no integer."""
    rows = log.where(~F.col("auth").eqNullSafe(schemas.LOGGED_OUT)).select(
        int_text("userId").alias("user_id"), F.col("userId").alias("_src_user_id"), F.col("sessionId").alias("session_id"), "ts")
    return enforce(rows, "users")


def session_gaps(log: DataFrame) -> DataFrame:
    """How long each user was idle before each session but their first.

    A session lasts from its first to its last row.  Sessions may overlap: the
    idle time counts from the latest end of all earlier ones, and is 0 if that
    lies behind the session's start.
    """
    sessions = _of_users(log).groupBy("user_id", "session_id").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    sessions = sessions.withColumn("day", F.floor(F.col("start") / DAY_MS))
    upto = (Window.unboundedPreceding, -1)
    days = (sessions.groupBy("user_id", "day").agg(F.max("end").alias("end"))
            .select("user_id", "day", F.max("end").over(Window.partitionBy("user_id").orderBy("day").rowsBetween(*upto)).alias("earlier")))
    within = Window.partitionBy("user_id", "day").orderBy("start", "session_id").rowsBetween(*upto)
    sessions = sessions.withColumn("before", F.max("end").over(within)).join(days, ["user_id", "day"])
    previous = F.greatest("before", "earlier")  # NULLs aside
    return sessions.where(previous.isNotNull()).select(
        "user_id", "session_id", epoch_millis_to_timestamp("start").alias("session_start"),
        epoch_millis_to_timestamp(previous).alias("previous_end"),
        F.greatest(F.col("start") - previous, F.lit(0)).alias("idle_ms"))



# Reference SQL (DuckDB, over the typed input tables).

SESSION_GAPS_SQL = f"""
WITH s AS (
  SELECT userId::INTEGER AS user_id, sessionId AS session_id, min(ts) AS start, max(ts) AS stop
  FROM listen_log WHERE auth IS DISTINCT FROM '{schemas.LOGGED_OUT}' GROUP BY 1, 2
), g AS (
  SELECT *, max(stop) OVER (PARTITION BY user_id ORDER BY start, session_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM s
)
SELECT user_id, session_id, make_timestamp(start * 1000) AS session_start, make_timestamp(previous * 1000) AS previous_end,
       greatest(start - previous, 0) AS idle_ms
FROM g WHERE previous IS NOT NULL"""
