"""How many sessions were open at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import epoch_millis_to_timestamp

HOUR_MS = 3_600_000


def peak_open_sessions(log: DataFrame) -> DataFrame:
    """Sessions open in each UTC hour, and the most open at one time.

    A session is open from its first to its last row, both included.  Sessions
    are first summed to one change per millisecond, so an hour's running count
    reads at most 3.6 million rows however many sessions there are.  Only one row
    per hour is put in order across the whole log.
    """
    spans = log.groupBy("sessionId").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    edges = spans.select(F.inline(F.array(
        F.struct(F.col("first").alias("ts"), F.lit(1).alias("opened"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("ts"), F.lit(0).alias("opened"), F.lit(-1).alias("change")))))
    edges = (edges.groupBy("ts").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
             .withColumn("hour", F.floor(F.col("ts") / HOUR_MS)))

    in_order = Window.orderBy("hour")
    hours = edges.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.sum("change").over(in_order).alias("after"), "change", F.lead("hour").over(in_order).alias("next"))
    # Hours without any change stay as the one before left them.
    quiet = (hours.where("after > 0 and next > hour + 1")
             .select(F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("before")))
    hours = hours.select("hour", (F.col("after") - F.col("change")).alias("before")).union(quiet)

    starts = hours.select((F.col("hour") * HOUR_MS).alias("ts"), F.lit(0).alias("opened"), F.col("before").alias("change"), "hour")
    points = edges.unionByName(starts).groupBy("hour", "ts").agg(F.sum("opened").alias("opened"), F.sum("change").alias("change"))
    points = points.withColumn("open", F.sum("change").over(Window.partitionBy("hour").orderBy("ts")))
    at_start = F.col("ts") == F.col("hour") * HOUR_MS
    peaks = points.groupBy("hour").agg(F.sum(F.when(at_start, F.col("open")).otherwise(F.col("opened"))).alias("sessions"),
                                       F.max(F.struct("open", (-F.col("ts")).alias("earliest"))).alias("peak"))
    return peaks.where("peak.open > 0").select(
        epoch_millis_to_timestamp(F.col("hour") * HOUR_MS).alias("hour_start"), "sessions",
        F.col("peak.open").alias("peak_sessions"), epoch_millis_to_timestamp(-F.col("peak.earliest")).alias("peak_at"))


# Reference SQL (DuckDB, over the typed input tables).

PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS (
  SELECT min(ts) AS a, max(ts) AS b FROM listen_log GROUP BY sessionId
), h AS (
  SELECT hour, count(*) AS sessions FROM (SELECT unnest(range(a // {HOUR_MS}, b // {HOUR_MS} + 1)) AS hour FROM s) GROUP BY hour
), p AS (
  SELECT a AS ts FROM s UNION SELECT hour * {HOUR_MS} FROM h
), n AS (
  SELECT p.ts, count(*) AS open FROM p JOIN s ON p.ts BETWEEN s.a AND s.b GROUP BY p.ts
)
SELECT make_timestamp(hour * {HOUR_MS} * 1000), sessions, open, make_timestamp(ts * 1000)
FROM n JOIN h ON ts // {HOUR_MS} = hour
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY open DESC, ts) = 1"""
