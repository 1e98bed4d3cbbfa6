"""A small hand-made catalog and activity log with the cases the star rules must get right.

All names, titles and IDs are made up for the tests.
"""

import datetime

from encore import schemas
from encore.sources.typed import stage_listen_log, stage_song_catalog

EPOCH = datetime.datetime(1970, 1, 1)


def ms(text: str) -> int:
    t = datetime.datetime.fromisoformat(text)
    return int((t - EPOCH) / datetime.timedelta(milliseconds=1))


def sid(prefix: str, n: int) -> str:
    return prefix + str(n).rjust(16, "0")


CATALOG = [
    # song_id, title, artist_id, artist_name, location, latitude, longitude, year, duration
    (sid("SO", 1), "Alpha", sid("AR", 1), "Ann", "Memphis", 35.5, -90.5, 2001, 218.5),
    (sid("SO", 1), "Alpha", sid("AR", 1), "Ann", "Memphis", 35.5, -90.5, 2001, 218.5),
    (sid("SO", 2), "Beta", sid("AR", 1), "Ann", "Tulsa", None, None, 0, 100.49999),
    (sid("SO", 3), "Alpha", sid("AR", 2), "Bob", "Oslo", 59.9, 10.7, 1999, 60.0),
    (sid("SO", 4), "Gamma", sid("AR", 3), "Bob", "Lima", -12.04, -77.04, 2010, 75.0),
]

EVENTS = [
    # userId, firstName, lastName, auth, level, page, song, artist, ts
    ("1", "Kim", "Lee", "Logged In", "free", "NextSong", "Alpha", "Ann", "2018-11-02 23:59:59.999"),
    ("1", "Kim", "Lee", "Logged In", "paid", "NextSong", "Beta", "Ann", "2018-11-03 00:00:00"),
    ("2", "Sam", "Roe", "Logged In", "free", "NextSong", "Alpha", "Bob", "2018-11-04 12:00:00"),
    ("2", "Sam", "Roe", "Logged In", "paid", "Home", None, None, "2018-11-04 12:00:00"),
    ("3", "Pat", "Fox", "Logged In", "free", "NextSong", "alpha", "Ann", "2018-12-31 08:00:00"),
    ("", None, None, "Logged Out", "free", "Home", None, None, "2018-11-05 09:00:00"),
    ("4", "Max", "Orr", None, "free", "NextSong", "Gamma", "Bob", "2018-11-05 10:00:00"),
    ("5", "Kim", "Lee", "Logged In", "free", "NextSong", "Gamma", "Bob", "2018-11-05 11:00:00"),
]


def catalog_frame(spark):
    rows = [(s, 1, t, an, lat, y, d, a, lon, loc) for s, t, a, an, loc, lat, lon, y, d in CATALOG]
    return spark.createDataFrame(rows, schemas.SONG_CATALOG)


def log_frame(spark, events=EVENTS):
    rows = [(art, auth, fn, None, 0, ln, None, lvl, None, "GET", page, None, 7, song, 200, ms(ts),
             None, uid) for uid, fn, ln, auth, lvl, page, song, art, ts in events]
    return spark.createDataFrame(rows, schemas.LISTEN_LOG)


def staged(spark, events=EVENTS):
    return stage_listen_log(log_frame(spark, events)), stage_song_catalog(catalog_frame(spark))
