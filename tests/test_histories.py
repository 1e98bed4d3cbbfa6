"""Tier periods, session gaps and recommendations on made-up rows."""

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.operators.ordering import with_position
from encore.plans import histories
from encore.plans.recommendations import recommend_songs

START = datetime.datetime(2026, 10, 1)
EVENT = "userId string, ts timestamp_ntz, level string, firstName string, lastName string, gender string, auth string"


def _periods(rows):
    """Periods worked out one event after the other."""
    events = defaultdict(set)
    for user, ts, level, name, _, _, auth in rows:
        if auth and auth != schemas.LOGGED_OUT:
            events[int(user)].add((ts, level))
    out = set()
    for user, pairs in events.items():
        pairs = sorted(pairs)
        starts = [p for i, p in enumerate(pairs) if i == 0 or pairs[i - 1][1] != p[1]]
        ends = [p for i, p in enumerate(pairs) if i == len(pairs) - 1 or pairs[i + 1][1] != p[1]]
        for i, (start, end) in enumerate(zip(starts, ends)):
            out.add((user, f"{end[0]} {end[1]}", start[1], start[0], starts[i + 1][0] if i + 1 < len(starts) else None))
    return out


def test_tier_periods(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(1500):  # user 1 is very active; times tie, and some days hold one event or none
        ts = START + datetime.timedelta(hours=rng.randint(0, 300) * 5)
        level = rng.choice(["free", "free", "free", "paid"])
        rows.append((rng.choice(["1", "1", "01", "2", "3"]), ts, level, f"{ts} {level}", "L", "F", rng.choice(["Logged In", "Cancelled", None])))
    rows += [("x", START, "free", "", "", "", schemas.LOGGED_OUT), ("9", START, "paid", f"{START} paid", None, None, "Logged In")]
    got = histories.users_history(spark.createDataFrame(rows * 2, EVENT)).collect()
    assert {(r.user_id, r.first_name, r.level, r.valid_from, r.valid_to) for r in got} == _periods(rows)
    assert len(got) == len(_periods(rows))


@pytest.mark.parametrize("user, level", [("x1", "free"), (None, "free"), ("1", "gratis")])
def test_bad_users_fail_the_history(spark, user, level):
    events = spark.createDataFrame([(user, START, level, "", "", "", "Logged In")], EVENT)
    with pytest.raises(Exception, match="users."):
        histories.users_history(events).collect()


def test_overlapping_sessions_leave_no_gap(spark):
    hour = 3_600_000
    sessions = [("7", 1, 0, 30), ("7", 2, 1, 2), ("07", 3, 40, 41), ("7", 4, 40, 90), ("7", 5, 75, 76), ("8", 1, 5, 6)]  # user, session, hours
    rows = [(u, s, t * hour, "Logged In") for u, s, a, b in sessions for t in (b, a)] + [("", 9, 0, schemas.LOGGED_OUT)]
    got = histories.session_gaps(spark.createDataFrame(rows, "userId string, sessionId bigint, ts bigint, auth string")).collect()
    assert {(r.user_id, r.session_id, r.idle_ms // hour) for r in got} == {(7, 2, 0), (7, 3, 10), (7, 4, 0), (7, 5, 0)}
    assert {r.session_id: r.previous_end.day for r in got} == {2: 2, 3: 2, 4: 2, 5: 4}


def test_positions_in_a_whole_table(spark):
    rows = with_position(spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x")).repartition(7), "place", F.desc("x")).collect()
    assert {(r.x, r.place) for r in rows} == {(x, 5000 - x) for x in range(5000)}


def test_recommended_songs_are_new_to_the_listener_and_fit(spark):
    # Listeners of two groups that share no songs; each has heard half of their group's 40.
    rng = random.Random(3)
    heard = {user: set(rng.sample(range(user % 2 * 40, user % 2 * 40 + 40), 20)) for user in range(60)} | {99: set(range(75))}
    plays = spark.createDataFrame([(u, f"S{s:02}", 1) for u, songs in heard.items() for s in songs] * 2, "user_id int, song_id string, n bigint")
    got = defaultdict(list)
    for r in recommend_songs(plays).orderBy("user_id", "rank").collect():
        got[r.user_id].append((r["rank"], int(r.song_id[1:])))
    for user, songs in heard.items():
        assert [rank for rank, _ in got[user]] == list(range(1, min(10, 80 - len(songs)) + 1))
        assert not songs & {s for _, s in got[user]} and len({s for _, s in got[user]}) == len(got[user])
    fitting = sum(s // 40 == user % 2 for user in range(60) for _, s in got[user])
    assert fitting >= 500  # of 600; popularity alone gives about half


def test_recommendations_are_heard_later(spark, data_root):
    """At least half as often as each listener's most popular unheard songs are."""
    from encore.operators import star
    from encore.plans import jobs
    folder = f"{data_root}/sf0.01"
    events, catalog = jobs.staged_plays(spark, folder)
    first = F.col("ts") < F.lit("2026-12-01").cast("timestamp_ntz")
    heard, later = (defaultdict(set) for _ in range(2))
    count = defaultdict(int)
    for part, into in ((events.where(first), heard), (events.where(~first), later)):
        for r in star.weighted_songplays(part, catalog, ["user_id", "song_id"]).collect():
            into[r.user_id].add(r.song_id)
            if into is heard:
                count[r.song_id] += r.n
    popular = sorted(count, key=lambda s: (-count[s], s))
    plain = sum(s in later[u] for u, own in heard.items() for s in [s for s in popular if s not in own][:10])
    rows = jobs.recommend_songs(spark, folder).collect()
    assert len(rows) == 10 * len(heard) and not any(r.song_id in heard[r.user_id] for r in rows)
    assert plain >= 100 and sum(r.song_id in later[r.user_id] for r in rows) >= plain / 2
