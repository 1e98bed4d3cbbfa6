"""Open sessions per hour on made-up rows."""

from encore.plans.open_sessions import HOUR_MS, peak_open_sessions


def test_quiet_hours_and_borders(spark):
    h = HOUR_MS
    spans = {1: (0, 3 * h + 5), 2: (10, 20), 3: (20, h - 1), 4: (h, h), 5: (6 * h, 7 * h - 1)}
    rows = [(s, t) for s, span in spans.items() for t in span] * 2
    got = peak_open_sessions(spark.createDataFrame(rows, "sessionId bigint, ts bigint")).orderBy("hour_start").collect()
    assert [(r.hour_start.hour, r.sessions, r.peak_sessions, r.peak_at.hour, r.peak_at.microsecond // 1000) for r in got] == [
        (0, 3, 3, 0, 20), (1, 2, 2, 1, 0), (2, 1, 1, 2, 0), (3, 1, 1, 3, 0), (6, 1, 1, 6, 0)]


def test_no_rows(spark):
    assert peak_open_sessions(spark.createDataFrame([], "sessionId bigint, ts bigint")).count() == 0
