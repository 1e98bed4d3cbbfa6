"""Required columns and type fit of the star tables.

The same rules serve two purposes: :func:`enforce` turns any violation into a
failed write (so nothing is written), and :func:`violation_counts` reports how
many rows break each rule before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions import decimal_fits, int_text_ok


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    kind: str  # "required" or "fit"
    what: str
    broken: Callable[[], Column]  # true on a row that breaks the rule

    @property
    def message(self) -> str:
        return f"{self.table}.{self.column}: {self.what}"


def _required(table: str, column: str) -> Rule:
    return Rule(table, column, "required", "NULL in a required column",
                lambda: F.col(column).isNull())


def _max_chars(table: str, column: str, n: int) -> Rule:
    return Rule(table, column, "fit", f"value over {n} characters",
                lambda: F.coalesce(F.char_length(column) > n, F.lit(False)))


def _int_text(table: str, column: str, source: str) -> Rule:
    return Rule(table, column, "fit", "ID text that is not an integer in int range",
                lambda: ~int_text_ok(source))


def _decimal(table: str, column: str, source: str, precision: int, scale: int) -> Rule:
    return Rule(table, column, "fit", f"value does not fit decimal({precision},{scale})",
                lambda: ~decimal_fits(F.col(source), precision, scale))


def _smallint(table: str, column: str, source: str) -> Rule:
    return Rule(table, column, "fit", "value outside smallint range",
                lambda: F.col(source).isNotNull() & F.col(source).try_cast(T.ShortType()).isNull())


RULES: dict[str, list[Rule]] = {
    "songplays": [
        _required("songplays", "songplay_id"),
        _required("songplays", "start_time"),
        _required("songplays", "user_id"),
        _required("songplays", "song_id"),
        _required("songplays", "artist_id"),
        _max_chars("songplays", "level", 4),
        _max_chars("songplays", "song_id", 18),
        _max_chars("songplays", "artist_id", 18),
        _int_text("songplays", "user_id", "_src_user_id"),
        _int_text("songplays", "session_id", "_src_session_id"),
    ],
    "users": [
        _required("users", "user_id"),
        _max_chars("users", "level", 4),
        _int_text("users", "user_id", "_src_user_id"),
    ],
    "songs": [
        _required("songs", "song_id"),
        _max_chars("songs", "song_id", 18),
        _smallint("songs", "year", "_src_year"),
        _decimal("songs", "duration", "_src_duration", 9, 5),
    ],
    "artists": [
        _required("artists", "artist_id"),
        _max_chars("artists", "artist_id", 18),
        _decimal("artists", "latitude", "_src_latitude", 7, 5),
        _decimal("artists", "longitude", "_src_longitude", 8, 5),
    ],
    "time": [_required("time", "start_time")],
}


def enforce(df: DataFrame, table: str) -> DataFrame:
    """``df`` whose evaluation fails on the first row breaking a rule of ``table``.

    The checks ride on the write's own projection, so a failing write leaves
    the table as it was.  Columns named ``_src_*`` are dropped afterwards.
    """
    rules = RULES.get(table, [])
    out = []
    for c in df.columns:
        if c.startswith("_src_"):
            continue
        expr = F.col(c)
        mine = [r for r in rules if r.column == c]
        if mine:
            chain = F.when(mine[0].broken(), F.raise_error(F.lit(mine[0].message)))
            for r in mine[1:]:
                chain = chain.when(r.broken(), F.raise_error(F.lit(r.message)))
            expr = chain.otherwise(expr)
        out.append(expr.alias(c))
    return df.select(*out)


def violation_counts(frames: dict[str, DataFrame], kind: str) -> DataFrame:
    """One row per rule of ``kind`` with the number of rows breaking it.

    Each table is scanned once, all its rules counted in the same aggregate.
    """
    parts = []
    for table, df in frames.items():
        rules = [r for r in RULES.get(table, []) if r.kind == kind]
        if not rules:
            continue
        aggs = [F.count(F.when(r.broken(), F.lit(1))).alias(f"c{i}") for i, r in enumerate(rules)]
        stacked = F.stack(F.lit(len(rules)), *[x for i, r in enumerate(rules)
                                               for x in (F.lit(r.column), F.col(f"c{i}"))])
        parts.append(df.agg(*aggs).select(F.lit(table).alias("table_name"),
                                           stacked.alias("column_name", "n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
