"""Physical-plan checks: no Python in the hot path, no cartesian products,
filters and column pruning reach the scan, and skew-prone steps reduce map-side."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore.plans import jobs

ANALYTICS = ["top_songs", "top_artists", "top_listeners", "users_per_level",
             "avg_plays_per_user_by_level", "top_songs_per_level", "plays_per_hour",
             "plays_by_weekday", "daily_active_users", "user_activity", "session_summary",
             "top_locations", "plays_by_user_agent", "monthly_top_artists", "weekly_top_songs",
             "songs_never_played", "artist_listeners", "plays_by_release_decade",
             "hourly_plays_by_level", "plays_by_gender", "level_transitions", "unmatched_plays",
             "play_match_fanout", "user_id_cast_check", "page_counts", "repeated_log_rows",
             "artist_attribute_conflicts", "namesake_artists", "duplicate_catalog_songs",
             "approx_daily_listeners", "approx_top_songs", "approx_session_length_quantiles",
             "listener_retention", "subscription_changes_daily", "plays_per_session_histogram"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_python_and_no_cartesian_product(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans a {bad}"


def test_play_filter_and_pruning_reach_the_scan(spark, sf001):
    p = plan(jobs.top_artists(spark, sf001))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in p
    assert "ReadSchema: struct<artist:string,page:string,song:string>" in p


def test_latest_user_rows_are_cut_before_the_shuffle(spark, sf001):
    ev, _ = jobs.staged(spark, sf001)
    from encore.operators import star
    p = plan(star.users_latest(ev))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_play_counts_are_combined_before_the_join(spark, sf001):
    p = plan(jobs.top_songs(spark, sf001))
    assert "partial_count" in p


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from encore.operators import star
    from tests.compare import rows_of_spark
    ev, cat = jobs.staged(spark, sf001)
    a = star.weighted_songplays(ev, cat, ["artist_id", "user_id"])
    b = star.weighted_songplays(ev.repartition(13), cat.repartition(3), ["artist_id", "user_id"])
    assert rows_of_spark(a.groupBy("artist_id").sum("n")) == rows_of_spark(b.groupBy("artist_id").sum("n"))


def window_partitions(df) -> list:
    """The partition spec of every window node of the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [n.get("partitionSpec") for n in nodes if n.get("class", "").endswith("WindowExec")]


def test_window_check_sees_an_unpartitioned_window(spark):
    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert window_partitions(df) == [[]]


@pytest.mark.parametrize("name", ANALYTICS + ["users_latest_single", "level_transitions"])
def test_no_window_over_all_rows(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert all(spec for spec in window_partitions(df)), f"{name} plans a window over one partition"


def test_repeated_rows_count_as_equal_like_in_grouping(spark):
    from encore import schemas
    from encore.plans.profiling import repeated_log_rows
    numbers = {"length", "registration"}
    schema = ", ".join(f"{c} {'double' if c in numbers else 'string'}" for c in schemas.LOG_COLUMNS)

    def row(**values):
        return tuple(values.get(c) for c in schemas.LOG_COLUMNS)

    rows = [row(length=0.0), row(length=-0.0), row(length=float("nan")), row(length=float("nan")), row(length=float("nan")),
            row(artist="a"), row(song="a"), row(artist="", song="a"), row(artist='a","song":"b'), row(artist="a", song="b"), row(), row()]
    log = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, repeated_log_rows(log).collect())) == [(2, 2), (3, 1)]
    plan = repeated_log_rows(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [digest" in plan  # wide rows are not held while counting
