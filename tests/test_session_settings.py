"""Results do not depend on the session time zone or on ANSI mode."""

import pytest

from encore.operators import star
from encore.plans import analytics, jobs, profiling
from tests.compare import assert_same, duck

CASES = {
    "time_dim": star.TIME_DIM_SQL,
    "plays_per_hour": analytics.PLAYS_PER_HOUR_SQL,
    "daily_active_users": analytics.DAILY_ACTIVE_USERS_SQL,
    "weekly_top_songs": analytics.WEEKLY_TOP_SONGS_SQL,
    "listener_retention": analytics.LISTENER_RETENTION_SQL,
    "level_transitions": profiling.LEVEL_TRANSITIONS_SQL,
    "type_fit_check": profiling.TYPE_FIT_CHECK_SQL,
}


@pytest.fixture()
def other_settings(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_another_zone_without_ansi(spark, sf001, other_settings, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001), CASES[name])
