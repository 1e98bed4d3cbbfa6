"""Loading raw activity-log lines into event staging through a path list.

A line holds one or more JSON objects separated by white space; each object is
a record.  Staging column *i* takes the value at JSON path *i* of the path
list.  A line that is not valid JSON, or holds any value that cannot become
its column's type, is rejected whole and reported with its file and line.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions.json import (decimal_value, epoch_value, integer_value, not_scalar, raw_text, reason_for,
                                   rewritten, text_value, with_only_object)
from encore.operators.surrogate import surrogate_id
from encore.session import fresh_path, materialize_into
from encore.sources.json_split import why_not_objects, with_objects

LOG_LOAD_ID = "event_staging"
#: Characters of a rejected text that the error report shows.
REPORTED = 16


def default_paths() -> list[str]:
    """``$['<column>']`` for every staging column, in staging order."""
    return [f"$['{c}']" for c in schemas.LOG_COLUMNS]


def check_paths(paths: list[str]) -> list[str]:
    if len(paths) != len(schemas.LOG_COLUMNS):
        raise ValueError(f"the path list holds {len(paths)} paths; the log staging needs "
                         f"{len(schemas.LOG_COLUMNS)}")
    if any(not isinstance(p, str) or not p.startswith("$") for p in paths):
        raise ValueError("every entry of the path list must be a JSON path starting with $")
    return list(paths)


def read_paths(jsonpaths: DataFrame) -> list[str]:
    """The path list of a ``(position, path)`` table, checked before any log is read.

    The table is tiny and bounded (one row per staging column), so it is
    fetched to the driver to build the extraction expressions.
    """
    n = jsonpaths.count()
    if n != len(schemas.LOG_COLUMNS):
        raise ValueError(f"the path list holds {n} paths; the log staging needs "
                         f"{len(schemas.LOG_COLUMNS)}")
    rows = jsonpaths.select("position", "path").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(1, len(rows) + 1)):
        raise ValueError("path list positions must run 1, 2, ... without gaps or repeats")
    return check_paths([r["path"] for r in rows])


def paths_from_json(text: str) -> list[str]:
    """The path list of a JSON paths document: ``{"jsonpaths": [...]}`` or a bare list."""
    doc = json.loads(text)
    paths = doc.get("jsonpaths") if isinstance(doc, dict) else doc
    if not isinstance(paths, list):
        raise ValueError("a JSON paths document holds a list under 'jsonpaths'")
    return check_paths(paths)


def read_paths_file(spark, path: str) -> list[str]:
    """The path list stored as a JSON paths file (one small document)."""
    row = spark.read.text(path, wholetext=True).first()
    if row is None:
        raise ValueError(f"no path list in {path}")
    return paths_from_json(row[0])


@dataclass
class ParsedLog:
    """Every raw line with its converted records and, when rejected, the reason."""

    lines: DataFrame  # file, line, value, records, err_reason

    def records(self, keep_source: bool = False) -> DataFrame:
        ok = self.lines.where(F.col("err_reason").isNull())
        src = ["file", "line"] if keep_source else []
        rec = ok.select(*src, F.explode("records").alias("r"))
        cols = [F.col(f"r.{c}").alias(c) for c in schemas.LOG_COLUMNS]
        return rec.select(surrogate_id().alias("id"), *cols, *src)

    def rejects(self) -> DataFrame:
        return rejected_rows(self.lines, LOG_LOAD_ID, "file", "line", "value")


def rejected_rows(parsed: DataFrame, load_id: str, file_col: str, line: Column | str,
                  value_col: str) -> DataFrame:
    line = F.col(line) if isinstance(line, str) else line
    return parsed.where(F.col("err_reason").isNotNull()).select(
        F.lit(load_id).alias("load_id"),
        F.col(file_col).alias("file"),
        line.cast("bigint").alias("line"),
        F.substring(F.col(value_col), 1, REPORTED).alias("value"),
        F.substring("err_reason", 1, 48).alias("err_reason"),
    )


def _raw_record(e: Column, paths: list[str]) -> Column:
    """The texts of one record, and the first text column whose value is none.

    ``e`` holds the record parsed as it is and with its numbers as strings; the
    latter serve text columns, which take numbers as written.
    """
    return _raw_struct(e["plain"], paths, [raw_text(e["quoted" if c in schemas.LOG_TEXT_COLUMNS else "plain"], p)
                                           for c, p in zip(schemas.LOG_COLUMNS, paths)])


def _raw_struct(record: Column, paths: list[str], texts: list[Column]) -> Column:
    """``texts``, one for each staging column, and the first text column whose value in ``record`` is none."""
    named = list(zip(schemas.LOG_COLUMNS, paths, texts))
    wrong = [F.when(not_scalar(record, p, raw), F.lit(c)) for c, p, raw in named if c in schemas.LOG_TEXT_COLUMNS]
    return F.struct(*[raw.alias(c) for c, _, raw in named], F.coalesce(*wrong).alias("_no_text"))


def _typed_record(r: Column, max_bytes: int | None, scale: int) -> Column:
    """Converted staging values of one record of raw texts, plus the first failure."""
    fields, oks = [], []
    for name in schemas.LOG_COLUMNS:
        raw = r[name]
        if name in schemas.LOG_INTEGER_COLUMNS:
            c = integer_value(raw)
        elif name in schemas.LOG_EPOCH_COLUMNS:
            c = epoch_value(raw)
        elif name in schemas.LOG_DECIMAL_COLUMNS:
            c = decimal_value(raw, scale)
        else:
            c = text_value(raw, max_bytes)
        fields.append(c.value.alias(name))
        if name not in schemas.LOG_TEXT_COLUMNS:
            oks.append((name, c.ok))
    no_text = F.concat(F.lit("cannot convert value of "), r["_no_text"])
    return F.struct(*fields, F.coalesce(no_text, reason_for(oks)).alias("_err"))


def _convert(step: DataFrame, paths: list[str], max_bytes: int | None, scale: int) -> DataFrame:
    """``step`` with the objects of ``_elems`` turned into staging ``records``."""
    kept = [c for c in step.columns if c != "_elems"]
    return _typed(step.select(*kept, F.transform("_elems", lambda e: _raw_record(e, paths)).alias("_raw")), max_bytes, scale)


def _typed(step: DataFrame, max_bytes: int | None, scale: int) -> DataFrame:
    """``step`` with the raw texts of ``_raw`` turned into staging ``records``."""
    kept = [c for c in step.columns if c != "_raw"]
    return step.select(*kept, F.transform("_raw", lambda r: _typed_record(r, max_bytes, scale)).alias("records"))


def parse_log_lines(lines: DataFrame, paths: list[str] | None = None,
                    max_bytes: int | None = schemas.TEXT_MAX_BYTES,
                    scale: int = schemas.STAGING_SCALE, path: str | None = None) -> ParsedLog:
    """Parse ``(file, line, value)`` rows once and store the outcome in ``path``.

    ``path`` is an unused folder every executor reaches, by default a fresh one
    below the shared folder.  Lines that are one JSON object, nearly all of
    them, are converted on the way and keep only their reported beginning.
    The others are stored as they are and split when read back, as are lines
    with a number such as ``200.0`` in a text column, so usual lines are spared
    the splitting.
    """
    paths = check_paths(paths if paths is not None else default_paths())
    value, records = F.col("value"), F.col("records")
    first = with_only_object(lines.select("file", "line", "value"), "value", "_one")
    one = F.col("_one")
    # Texts as columns of their own: Spark compiles them, other than what is inside an array.
    texts = {f"_text_{c}": p for c, p in zip(schemas.LOG_COLUMNS, paths)}
    first = first.select("*", *[raw_text(one, p).alias(t) for t, p in texts.items()])
    respelt = reduce(or_, [rewritten(one, texts[f"_text_{c}"], F.col(f"_text_{c}"), value) for c in schemas.LOG_TEXT_COLUMNS])
    first = first.select("file", "line", "value", F.when(one.isNotNull() & ~respelt, F.array(
        _raw_struct(one, paths, [F.col(t) for t in texts]))).alias("_raw"))
    first = _typed(first, max_bytes, scale).withColumn(
        "value", F.when(records.isNull(), value).otherwise(F.substring(value, 1, REPORTED)))
    stored = materialize_into(first, path or fresh_path(lines.sparkSession, "log-parse"))

    rest = with_objects(stored.where(records.isNull()).select("file", "line", "value"), "value", "_elems")
    rest = _convert(rest, paths, max_bytes, scale)
    no_records = F.when(records.isNull(), why_not_objects(value))
    value_err = F.try_element_at(F.filter(records, lambda r: r["_err"].isNotNull()), F.lit(1))["_err"]
    columns = ["file", "line", "value", "records"]
    return ParsedLog(stored.where(records.isNotNull()).select(*columns, value_err.alias("err_reason")).unionByName(
        rest.select(*columns, F.coalesce(no_records, value_err).alias("err_reason"))))


def day_prefix(day: str) -> str:
    """File-name prefix of the log files that arrived on ``day`` (YYYY-MM-DD)."""
    y, m, _ = day.split("-")
    return f"log_data/{y}/{m}/{day}-events"


def select_day(lines: DataFrame, day: str) -> DataFrame:
    """Only the lines of files that arrived on ``day``; the filter reaches the scan."""
    return lines.where(F.col("file").startswith(day_prefix(day)))
