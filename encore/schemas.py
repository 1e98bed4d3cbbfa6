"""Table schemas of the warehouse and the documented defaults of the load.

Staging keeps the raw records nearly as they arrive; the star tables are the
typed, constrained form the analytics read.  All widths and defaults the
loaders rely on live here so they can be changed in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Longest text a staging column holds, in UTF-8 bytes.  Longer values are cut
# on a character boundary.  None disables the cut.
TEXT_MAX_BYTES = 256

# Scale of the staging decimals (duration, coordinates, length, registration).
# 0 means whole numbers, rounded half away from zero.
STAGING_SCALE = 0

# The one page value that marks a song play.
PLAY_PAGE = "NextSong"

# The sign-in state of visitors, which the user dimension leaves out.
LOGGED_OUT = "Logged Out"

S, I, L, B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS = T.TimestampNTZType()
SMALL = T.ShortType()


def staging_decimal(scale: int = STAGING_SCALE) -> T.DecimalType:
    return T.DecimalType(18, scale)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Activity-log columns in the order of the raw records and of the path list.
LOG_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName",
    "length", "level", "location", "method", "page", "registration",
    "sessionId", "song", "status", "ts", "userAgent", "userId",
]

# Song-catalog columns in staging order.
SONG_COLUMNS = [
    "song_id", "num_songs", "title", "artist_name", "artist_latitude", "year",
    "duration", "artist_id", "artist_longitude", "artist_location",
]

LOG_INTEGER_COLUMNS = {"itemInSession"}
LOG_DECIMAL_COLUMNS = {"length", "registration"}
LOG_EPOCH_COLUMNS = {"ts"}
LOG_TEXT_COLUMNS = [c for c in LOG_COLUMNS
                    if c not in LOG_INTEGER_COLUMNS | LOG_DECIMAL_COLUMNS | LOG_EPOCH_COLUMNS]

SONG_INTEGER_COLUMNS = {"num_songs", "year"}
SONG_DECIMAL_COLUMNS = {"artist_latitude", "duration", "artist_longitude"}
SONG_TEXT_COLUMNS = [c for c in SONG_COLUMNS
                     if c not in SONG_INTEGER_COLUMNS | SONG_DECIMAL_COLUMNS]


def event_staging_schema(scale: int = STAGING_SCALE) -> T.StructType:
    types = {c: S for c in LOG_TEXT_COLUMNS}
    types.update({c: I for c in LOG_INTEGER_COLUMNS})
    types.update({c: staging_decimal(scale) for c in LOG_DECIMAL_COLUMNS})
    types["ts"] = TS
    return _struct([("id", L)] + [(c, types[c]) for c in LOG_COLUMNS])


def traced(schema: T.StructType) -> T.StructType:
    """``schema`` with the file and line a record comes from."""
    return T.StructType([*schema.fields, T.StructField("file", S), T.StructField("line", L)])


def song_staging_schema(scale: int = STAGING_SCALE) -> T.StructType:
    types = {c: S for c in SONG_TEXT_COLUMNS}
    types.update({c: I for c in SONG_INTEGER_COLUMNS})
    types.update({c: staging_decimal(scale) for c in SONG_DECIMAL_COLUMNS})
    return _struct([("id", L)] + [(c, types[c]) for c in SONG_COLUMNS])


EVENT_STAGING = event_staging_schema()
SONG_STAGING = song_staging_schema()

SONGPLAYS = _struct([
    ("songplay_id", L), ("start_time", TS), ("user_id", I), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S),
    ("user_agent", S),
])
USERS = _struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)])
SONGS = _struct([("song_id", S), ("title", S), ("artist_id", S), ("year", SMALL),
                 ("duration", T.DecimalType(9, 5))])
ARTISTS = _struct([("artist_id", S), ("name", S), ("location", S),
                   ("latitude", T.DecimalType(7, 5)), ("longitude", T.DecimalType(8, 5))])
TIME = _struct([("start_time", TS), ("hour", SMALL), ("day", SMALL), ("week", SMALL),
                ("month", SMALL), ("year", SMALL), ("weekday", B)])
USERS_HISTORY = _struct([("user_id", I), ("first_name", S), ("last_name", S), ("gender", S), ("level", S),
                         ("valid_from", TS), ("valid_to", TS)])
LOAD_ERRORS = _struct([("load_id", S), ("file", S), ("line", L), ("value", S), ("err_reason", S)])

# Typed input tables as they arrive.
LISTEN_LOG = _struct([
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", T.DoubleType()), ("level", S), ("location", S),
    ("method", S), ("page", S), ("registration", T.DoubleType()), ("sessionId", L),
    ("song", S), ("status", I), ("ts", L), ("userAgent", S), ("userId", S),
])
SONG_CATALOG = _struct([
    ("song_id", S), ("num_songs", I), ("title", S), ("artist_name", S),
    ("artist_latitude", T.DoubleType()), ("year", I), ("duration", T.DoubleType()),
    ("artist_id", S), ("artist_longitude", T.DoubleType()), ("artist_location", S),
])
LOG_LINES = _struct([("file", S), ("line", L), ("value", S)])
SONG_FILES = _struct([("path", S), ("text", S)])

STAR_TABLES = ["songplays", "users", "songs", "artists", "time"]
STAGING_TABLES = ["song_staging", "event_staging"]
ALL_TABLES = STAGING_TABLES + STAR_TABLES + ["load_errors"]

TABLE_SCHEMAS = {
    "event_staging": EVENT_STAGING,
    "song_staging": SONG_STAGING,
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
    "load_errors": LOAD_ERRORS,
    "users_history": USERS_HISTORY,  # made on request
}

# Tables whose first column is a generated surrogate key.
ID_COLUMNS = {"event_staging": "id", "song_staging": "id", "songplays": "songplay_id"}
