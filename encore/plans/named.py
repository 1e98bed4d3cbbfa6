"""Running a registered analytics query by name or number, or any SQL text.

The registered queries are the five classic warehouse reports, numbered in
menu order.  SQL text runs against temporary views named after the star and
staging tables.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from encore.operators import star
from encore.plans import analytics

StarTables = dict[str, DataFrame]

REGISTERED: dict[str, tuple[str, Callable[[StarTables], DataFrame]]] = {
    "sample_plays": ("Any five play facts: time, user, tier and place",
                     lambda t: analytics.sample_plays(t["songplays"])),
    "top_songs": ("The ten most played songs by title and artist name",
                  lambda t: analytics.top_songs(star.weigh(t["songplays"], ["song_id", "artist_id"]),
                                                t["songs"], t["artists"])),
    "top_artists": ("The five most played artist names",
                    lambda t: analytics.top_artists(star.weigh(t["songplays"], ["artist_id"]),
                                                    t["artists"])),
    "top_listeners": ("The five listener names with the most plays",
                      lambda t: analytics.top_listeners(star.weigh(t["songplays"], ["user_id"]),
                                                        t["users"])),
    "users_per_level": ("Number of user rows in each subscription tier",
                        lambda t: analytics.users_per_level(t["users"])),
}


def list_queries() -> list[tuple[int, str, str]]:
    """(number, name, summary) of every registered query."""
    return [(i + 1, name, summary) for i, (name, (summary, _)) in enumerate(REGISTERED.items())]


def run_named_query(spark: SparkSession, tables: StarTables, query: str | int,
                    limit: int | None = None) -> DataFrame:
    """A registered query by name or 1-based number, or ``query`` as SQL text."""
    names = list(REGISTERED)
    if isinstance(query, int) or (isinstance(query, str) and query.strip().isdigit()):
        i = int(query)
        if not 1 <= i <= len(names):
            raise ValueError(f"no query number {i}; there are {len(names)}")
        df = REGISTERED[names[i - 1]][1](tables)
    elif query in REGISTERED:
        df = REGISTERED[query][1](tables)
    else:
        for name, frame in tables.items():
            frame.createOrReplaceTempView(name)
        df = spark.sql(query)
    return df.limit(limit) if limit is not None else df
