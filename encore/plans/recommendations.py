"""Songs for listeners, learned from what all listeners played."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.ordering import with_position
from encore.session import fresh_path, materialize_into

#: Unheard songs judged for each listener, most played first.
CONSIDERED = 40
#: How much a listener's taste counts beside a song's popularity.
TASTE = 1.0


def _product(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def recommend_songs(plays: DataFrame, k: int = 10, factors: int = 16, turns: int = 5) -> DataFrame:
    """``user_id, rank, song_id``: ``k`` songs per listener that others played and they did not.

    ``plays`` has ``user_id, song_id`` and ``n`` plays; groups may be split over
    rows.  Listeners' tastes come from a factorisation of all plays.  Each
    listener's ``CONSIDERED`` most popular unheard songs are then ordered by
    popularity and taste, so work grows with the number of plays, not with
    listeners times songs.  Who has heard nearly everything gets fewer songs.
    """
    spark = plays.sparkSession
    heard = plays.where("user_id is not null and song_id is not null").groupBy("user_id", "song_id").agg(F.sum("n").alias("n"))
    heard = materialize_into(heard, fresh_path(spark, "heard"))
    songs = heard.groupBy("song_id").agg(F.sum("n").alias("plays"))
    songs = materialize_into(with_position(songs, "place", F.desc("plays"), "song_id"), fresh_path(spark, "popular-songs"))
    total = songs.count()
    if not total:
        return spark.createDataFrame([], "user_id int, rank int, song_id string")

    # Among a listener's h + CONSIDERED most popular songs at least CONSIDERED are unheard.
    reach = F.least(F.count(F.lit(1)) + CONSIDERED, F.lit(total))
    listeners = heard.groupBy("user_id").agg(reach.alias("reach"))
    offered = (listeners.select("user_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "reach")).alias("place")).join(songs, "place")
               .join(heard, ["user_id", "song_id"], "left_anti"))

    ratings = heard.join(songs, "song_id").select("user_id", F.col("place").cast("int").alias("place"), F.log1p("n").cast("float").alias("n"))
    model = ALS(userCol="user_id", itemCol="place", ratingCol="n", implicitPrefs=True, rank=factors, maxIter=turns, seed=1).fit(ratings)
    tastes = model.userFactors.select(F.col("id").alias("user_id"), F.col("features").alias("taste"))
    traits = model.itemFactors.select(F.col("id").cast("bigint").alias("place"), F.col("features").alias("traits"))
    score = F.log("plays") + TASTE * _product("taste", "traits")
    judged = offered.join(traits, "place").join(tastes, "user_id").select("user_id", "song_id", score.alias("score"))
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_id")
    return judged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("user_id", "rank", "song_id")
