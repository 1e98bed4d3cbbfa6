"""Approximate metrics stay within their stated error of the exact answers."""

import pytest

from encore.plans import approximate, jobs
from tests.compare import duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_daily_listeners_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r["day"]: r["listeners"] for r in jobs.approx_daily_listeners(spark, folder).collect()}
    want = dict(duck(folder).execute(
        "SELECT make_timestamp(ts * 1000)::DATE, count(DISTINCT userId) FROM listen_log "
        "WHERE page = 'NextSong' AND userId <> '' GROUP BY 1").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_users_per_level_within_five_percent(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = {r["level"]: r["users"] for r in jobs.approx_distinct_users_per_level(spark, folder).collect()}
    want = dict(duck(folder).execute(
        "SELECT level, count(DISTINCT userId) FROM listen_log WHERE userId <> '' GROUP BY 1").fetchall())
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_session_length_quantiles_meet_rank_bounds(spark, sf001):
    lengths = sorted(n for (n,) in duck(sf001).execute(
        "SELECT count(*) FROM listen_log GROUP BY sessionId").fetchall())
    total = len(lengths)
    for r in jobs.approx_session_length_quantiles(spark, sf001).collect():
        q, e = r["q"], r["events"]
        shorter = sum(1 for n in lengths if n < e)
        longer = sum(1 for n in lengths if n > e)
        assert shorter <= (q + 0.01) * total and longer <= (1 - q + 0.01) * total


def test_top_songs_are_heavy_hitters(spark, sf001):
    rows = duck(sf001).execute(
        "SELECT song, artist, count(*) FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL "
        "AND artist IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC").fetchall()
    n = sum(r[2] for r in rows)
    exact = {(s, a): c for s, a, c in rows}
    got = {(r["song"], r["artist"]): r["plays"] for r in jobs.approx_top_songs(spark, sf001).collect()}
    assert len(got) <= 10
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    tenth = rows[9][2]
    assert all(k in got for k, c in exact.items() if c > tenth + 0.002 * n)
    assert approximate.HLL_LG_K >= 12
