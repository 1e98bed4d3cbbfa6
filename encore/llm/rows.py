"""Row identity, stored intermediate tables and bounded samples.

Document IDs may be NULL or repeated, so operators that decide the fate of
single rows identify them by where they are stored: the file and the position
in it.  That identity survives a task being run again on another executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import fresh_path
from encore.sources.tables import read_table

FILE, ROW = "encore_row_file", "encore_row_index"
KEY = [FILE, ROW]


@lru_cache(8)
def _ship_package(application: str) -> None:
    """Give the running application's workers this package, so they need no copy of their own."""
    package = Path(__file__).parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="encore-package-"), "encore.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    SparkSession.active().sparkContext.addPyFile(archive)


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, ready for operators that run Python in tasks."""
    _ship_package(spark.sparkContext.applicationId)
    return read_table(spark, folder, name)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared folder and read it back.

    Cuts lineage, keeps later joins splittable when a key is hot (their sides
    are plain scans) and survives lost executors.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with two columns that identify each row; unchanged if it has them.

    Rows of a table read from files are named by file and position.  Any other
    DataFrame is stored first, so that its rows have both.
    """
    if set(KEY) <= set(docs.columns):
        return docs
    names = [F.xxhash64("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW)]
    try:
        return docs.select("*", *names)
    except AnalysisException:
        return stored(docs, "rows").select("*", *names)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` (with row keys) that are not in ``dropped``, without the keys."""
    return docs.join(dropped.select(*KEY), KEY, "left_anti").drop(*KEY)


def hash_bound(size: int, distinct: int) -> int:
    """The hash, of 63 bits, below which about ``size`` of ``distinct`` values lie."""
    return (1 << 63) - 1 if distinct <= size else (size << 63) // distinct


def hash_sample(df: DataFrame, size: int, *identity: str, by: Column | None = None) -> DataFrame:
    """About ``size`` distinct rows of ``df`` (per value of ``by``, if given), picked by a hash.

    Rows that agree in the columns ``identity`` (and ``by``) count once, however
    often they repeat.  The same are picked at every run, and a group of clearly
    fewer is taken whole.  ``by`` must have few distinct values.
    """
    mark, group = "encore_sample_mark", "encore_sample_group"
    df = df.withColumns({mark: F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *identity), 1),
                         group: F.lit("") if by is None else by.cast("string")})
    bound = F.lit(-1)
    for r in df.groupBy(group).agg(F.approx_count_distinct(mark).alias("distinct")).collect():
        bound = F.when(F.col(group).eqNullSafe(F.lit(r[group])), F.lit(hash_bound(size, r["distinct"]))).otherwise(bound)
    return df.where(F.col(mark) <= bound).dropDuplicates([*identity, group]).drop(mark, group)
