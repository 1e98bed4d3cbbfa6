"""Raw JSON loading: path lists, coercions, multi-object lines, rejects and subsets.

Every record here is made up for the test.
"""

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.profiling import late_log_lines
from encore.sources.raw_log import check_paths, default_paths, parse_log_lines

FILE = "log_data/2018/11/2018-11-01-events-000.json"


def record(**over):
    base = {c: None for c in schemas.LOG_COLUMNS}
    base.update(artist="Ann", auth="Logged In", page="NextSong", song="Alpha", userId="7",
                ts=1541105830796, status=200, itemInSession=3, sessionId=44)
    base.update(over)
    return base


def lines_frame(spark, values):
    rows = [(FILE, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.LOG_LINES)


def load(spark, values, paths=None):
    p = parse_log_lines(lines_frame(spark, values), paths)
    return p.records(keep_source=True), p.rejects()


def test_coercions_of_one_record(spark):
    line = json.dumps(record(itemInSession="5", registration=1540919166796.0, length=218.5))
    recs, rej = load(spark, [line])
    assert rej.count() == 0
    r = recs.first()
    assert r["ts"] == datetime.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert (r["status"], r["itemInSession"], r["sessionId"]) == ("200", 5, "44")
    assert r["registration"] == Decimal("1540919166796") and r["length"] == Decimal("219")


def test_missing_null_and_unknown_keys(spark):
    rec = record(gender=None, extra_key="ignored")
    del rec["location"]
    r = load(spark, [json.dumps(rec)])[0].first()
    assert r["gender"] is None and r["location"] is None


def test_blank_integer_is_null_but_bad_integer_rejects_line(spark):
    good = json.dumps(record(itemInSession=""))
    bad = json.dumps(record(itemInSession="n/a"))
    recs, rej = load(spark, [good, bad])
    assert recs.count() == 1 and recs.first()["itemInSession"] is None
    r = rej.first()
    assert (r["file"], r["line"], r["load_id"]) == (FILE, 2, "event_staging")
    assert "itemInSession" in r["err_reason"] and len(r["err_reason"]) <= 48
    assert r["value"] == bad[:16]


def test_text_timestamp_is_rejected(spark):
    _, rej = load(spark, [json.dumps(record(ts="2026-11-03T10:00:00"))])
    assert rej.count() == 1 and "ts" in rej.first()["err_reason"]


def test_what_may_follow_an_object(spark):
    ends = ["", " \n", " x", "]", ' {"a":', ', {"a": 1}', '{"a": 1}']
    recs, rej = load(spark, ['{"userId": "} {", "status": -2.50e+3} {"status": "a 7"}' + end for end in ends])
    assert sorted((r["line"], r["status"]) for r in recs.collect()) == [(n, s) for n in (1, 2) for s in ("-2.50e+3", "a 7")]
    assert {(r["line"], r["err_reason"]) for r in rej.collect()} == {(n, "other text after a JSON object") for n in range(3, 8)}


def test_two_objects_on_a_line_both_load(spark):
    line = json.dumps(record(userId="1")) + " " + json.dumps(record(userId="2", song="x} {y"))
    recs, rej = load(spark, [line])
    assert rej.count() == 0
    assert sorted((r["userId"], r["song"]) for r in recs.collect()) == [("1", "Alpha"), ("2", "x} {y")]
    assert {r["line"] for r in recs.collect()} == {1}


def test_one_bad_object_rejects_the_whole_line(spark):
    line = json.dumps(record(userId="1")) + " " + json.dumps(record(userId="2", ts="soon"))
    recs, rej = load(spark, [line])
    assert recs.count() == 0 and rej.count() == 1


@pytest.mark.parametrize("text", ["{bad", '{"artist": "A"', "[1, 2]", "", '{"a":1},{"b":2}',
                                  '{"a":1}{"b":2}', '{"a":1,"a":2}'])
def test_invalid_lines_are_reported_never_lost(spark, text):
    recs, rej = load(spark, [text])
    assert recs.count() == 0 and rej.count() == 1


def test_path_list_order_and_nested_paths(spark):
    paths = default_paths()
    i, j = schemas.LOG_COLUMNS.index("artist"), schemas.LOG_COLUMNS.index("song")
    paths[i], paths[j] = paths[j], paths[i]
    paths[schemas.LOG_COLUMNS.index("location")] = "$['a']['b'][1]"
    line = json.dumps(dict(record(), a={"b": ["x", "Paris"]}))
    r = load(spark, [line], paths)[0].first()
    assert (r["artist"], r["song"], r["location"]) == ("Alpha", "Ann", "Paris")


def test_path_list_of_wrong_length_fails_before_reading():
    with pytest.raises(ValueError):
        check_paths(default_paths()[:-1])


def test_text_is_cut_to_256_bytes(spark):
    r = load(spark, [json.dumps(record(song="a" * 255 + "é"))])[0].first()
    assert len(r["song"].encode()) == 255


def test_staged_log_lines_match_a_typed_round_trip(spark, sf001):
    """Typed log rows written as JSON lines and loaded back give the typed staging rows."""
    from encore.sources.tables import read_table
    from encore.sources.typed import stage_listen_log
    log = read_table(spark, sf001, "listen_log")
    as_json = log.select(F.lit(FILE).alias("file"), F.monotonically_increasing_id().alias("line"),
                         F.to_json(F.struct(*schemas.LOG_COLUMNS)).alias("value"))
    p = parse_log_lines(as_json)
    assert p.rejects().count() == 0
    from tests.compare import rows_of_spark
    assert rows_of_spark(p.records().drop("id")) == rows_of_spark(stage_listen_log(log).drop("id"))


def test_values_are_not_bent_to_fit(spark):
    bad = [record(song=True), record(song={"a": 1}), record(song=["a"]), record(itemInSession=5.0000000001)]
    recs, rej = load(spark, [json.dumps(r) for r in bad] + [json.dumps(record(song="true", length=0.4999999999))])
    assert rej.count() == len(bad)
    assert (recs.first()["song"], recs.first()["length"]) == ("true", Decimal(0))


def test_files_with_records_of_earlier_days(spark):
    day = 1541105830796  # 2018-11-01, the day of the file
    lines = [json.dumps(record(ts=day)), json.dumps(record(ts=day - 86_400_000)), "{bad",
             json.dumps(record(ts=day - 3 * 86_400_000)) + " " + json.dumps(record(ts=day - 86_400_000))]
    parsed = parse_log_lines(lines_frame(spark, lines))
    assert [tuple(r) for r in late_log_lines(parsed.records(keep_source=True)).collect()] == [(FILE, 3, 3)]


SONG = {"song_id": "SO1", "num_songs": 1, "title": "Alpha", "artist_name": "Ann", "artist_latitude": None, "year": 1999,
        "duration": 218.5, "artist_id": "AR1", "artist_longitude": None, "artist_location": "Paris"}


def test_sample_of_plays(spark):
    from encore.plans.analytics import sample_plays
    plays = spark.createDataFrame([(i, "t", i, "free", "Paris", "agent") for i in range(7)],
                                  "songplay_id int, start_time string, user_id int, level string, location string, user_agent string")
    got = [tuple(r) for r in sample_plays(plays).collect()]
    assert len(set(got)) == 5 and set(got) <= {("t", i, "free", "Paris") for i in range(7)}
