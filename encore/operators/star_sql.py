"""The staging and star tables written as DuckDB SQL over the typed input tables.

A second, independent statement of the same rules, used by the tests: each
query's reference SQL is this prelude followed by one SELECT.  Dimension
choices that the rules leave open are spelled out the way the Spark code
makes them (the artist record with the smallest name, location, latitude and
longitude, NULL first).
"""

from __future__ import annotations

from encore import schemas


def _cut(x: str, max_bytes: int = schemas.TEXT_MAX_BYTES) -> str:
    """The longest prefix of at most ``max_bytes`` UTF-8 bytes, in DuckDB SQL."""
    return (f"CASE WHEN strlen({x}) <= {max_bytes} THEN {x} ELSE left({x}, "
            f"list_max(list_filter(range(0, {max_bytes + 1}), "
            f"lambda k: strlen(left({x}, k::INT)) <= {max_bytes}))::INT) END")


def _int_text(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _event_columns() -> str:
    out = []
    for c in schemas.LOG_COLUMNS:
        if c in schemas.LOG_DECIMAL_COLUMNS:
            out.append(f"TRY_CAST(round({c}) AS DECIMAL(18,0)) AS {c}")
        elif c == "ts":
            out.append("make_timestamp(ts * 1000) AS ts")
        elif c in schemas.LOG_INTEGER_COLUMNS:
            out.append(c)
        else:
            out.append(f"{_cut(f'CAST({c} AS VARCHAR)')} AS {c}")
    return ",\n    ".join(out)


def _catalog_columns() -> str:
    out = []
    for c in schemas.SONG_COLUMNS:
        if c in schemas.SONG_DECIMAL_COLUMNS:
            out.append(f"TRY_CAST(round({c}) AS DECIMAL(18,0)) AS {c}")
        elif c in schemas.SONG_INTEGER_COLUMNS:
            out.append(c)
        else:
            out.append(f"{_cut(c)} AS {c}")
    return ",\n    ".join(out)


STAR_SQL = f"""
WITH ev AS (
  SELECT
    {_event_columns()}
  FROM listen_log
), cat AS (
  SELECT
    {_catalog_columns()}
  FROM song_catalog
), sp AS (
  SELECT e.ts AS start_time, {_int_text('e.userId')} AS user_id, e.level, c.song_id, c.artist_id,
         {_int_text('e.sessionId')} AS session_id, e.location, e.userAgent AS user_agent,
         e.userId AS src_user_id, e.sessionId AS src_session_id
  FROM ev e JOIN cat c ON e.song = c.title AND e.artist = c.artist_name
  WHERE e.page = '{schemas.PLAY_PAGE}'
), users AS (
  SELECT {_int_text('userId')} AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level, userId AS src_user_id
  FROM (SELECT *, rank() OVER (PARTITION BY userId ORDER BY ts DESC) AS r
        FROM ev WHERE auth IS NOT NULL AND auth <> '{schemas.LOGGED_OUT}' AND ts IS NOT NULL) u
  WHERE r = 1
), songs AS (
  SELECT song_id, title, artist_id, TRY_CAST(year AS SMALLINT) AS year,
         TRY_CAST(duration AS DECIMAL(9,5)) AS duration, year AS src_year, duration AS src_duration
  FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM cat) d
), artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location,
         TRY_CAST(artist_latitude AS DECIMAL(7,5)) AS latitude,
         TRY_CAST(artist_longitude AS DECIMAL(8,5)) AS longitude,
         artist_latitude AS src_latitude, artist_longitude AS src_longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY
          artist_name ASC NULLS FIRST, artist_location ASC NULLS FIRST,
          artist_latitude ASC NULLS FIRST, artist_longitude ASC NULLS FIRST) AS r FROM cat) a
  WHERE r = 1
), time AS (
  SELECT start_time, hour(start_time)::SMALLINT AS hour, day(start_time)::SMALLINT AS day,
         weekofyear(start_time)::SMALLINT AS week, month(start_time)::SMALLINT AS month,
         year(start_time)::SMALLINT AS year, isodow(start_time) BETWEEN 1 AND 5 AS weekday
  FROM (SELECT DISTINCT ts AS start_time FROM ev) t
)
"""
