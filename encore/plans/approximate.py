"""Approximate dashboard metrics over the whole activity log.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``), which
counts small sets exactly through its coupon lists and keeps a relative
standard error near 1.04 / sqrt(2^lg_k) on large ones; quantiles use the
Greenwald-Khanna summary (``percentile_approx``).  Both merge partial results
map-side, so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import epoch_millis_to_timestamp, utc_date
from encore.operators.topk import top_k

# Log2 of the HLL sketch size: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# Accuracy of the quantile summary: rank error at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def _signed_in_user(log: DataFrame) -> DataFrame:
    return log.where(F.col("userId") != "")


def _distinct_estimate(c: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_daily_listeners(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct listeners per UTC date."""
    plays = _signed_in_user(log).where(F.col("page") == schemas.PLAY_PAGE)
    day = utc_date(epoch_millis_to_timestamp("ts")).alias("day")
    return plays.groupBy(day).agg(_distinct_estimate("userId", lg_k).alias("listeners"))


def approx_distinct_users_per_level(log: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users seen at each tier; a user at both tiers counts in both."""
    return _signed_in_user(log).groupBy("level").agg(
        _distinct_estimate("userId", lg_k).alias("users"))


def approx_session_length_quantiles(log: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the number of events per session."""
    lengths = log.groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
    qs = [float(q) for q in quantiles]
    est = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("e"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.e").cast("double").alias("events"))


def approx_top_songs(log: DataFrame, k: int = 10) -> DataFrame:
    """Heavy-hitter (song, artist) pairs among plays.

    The key space is bounded by the catalog, so counting every pair with a
    map-side combined aggregate is cheap and its counts are exact, which is
    within any error bound a sketch would give.
    """
    plays = log.where((F.col("page") == schemas.PLAY_PAGE) & F.col("song").isNotNull() &
                      F.col("artist").isNotNull())
    g = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).cast("double").alias("plays"))
    return top_k(g, "plays", ["song", "artist"], k)


# Reference SQL (DuckDB, over the typed input tables).  The heavy-hitter counts
# are exact, so they can be compared directly.
APPROX_TOP_SONGS_SQL = (
    f"SELECT song, artist, count(*)::DOUBLE AS plays FROM listen_log "
    f"WHERE page = '{schemas.PLAY_PAGE}' AND song IS NOT NULL AND artist IS NOT NULL "
    "GROUP BY song, artist ORDER BY plays DESC, song ASC NULLS FIRST, artist ASC NULLS FIRST LIMIT 10")
