"""Loading newly arrived raw log files into event staging, each file exactly once.

Input arrives as batches of whole files.  A run stages only the files no
earlier completed run has loaded.  Each run writes its staged rows and rejected
lines into partitions of its own, and records its files with the partitions'
name only after both writes succeeded.  Readers see recorded runs only, so a
run stopped anywhere before that is simply redone: nothing is added twice,
lost, or shown half done.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore import schemas
from encore.session import empty_frame, exists, scratch
from encore.sources.raw_log import parse_log_lines

RUN = "run"


class IncrementalLogLoad:
    """Event staging kept in ``root``, fed file by file across runs."""

    def __init__(self, spark: SparkSession, root: str, paths: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.paths = paths

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        """A table of this load, or an empty frame of ``schema`` before the first run."""
        path = self._path(name)
        return self.spark.read.parquet(path) if exists(self.spark, path) else empty_frame(self.spark, schema)

    def loaded_files(self) -> DataFrame:
        return self._read("loaded_files", StructType.fromDDL(f"file string, top bigint, {RUN} string"))

    def _recorded(self, name: str, schema: StructType) -> DataFrame:
        """The rows of a table that completed runs wrote."""
        df = self._read(name, StructType().add(RUN, "string"))
        if len(df.columns) == 1:
            return empty_frame(self.spark, schema)
        return df.join(self.loaded_files().select(RUN).distinct(), RUN, "left_semi").select(*schema.fieldNames())

    def staged(self) -> DataFrame:
        return self._recorded("event_staging", schemas.EVENT_STAGING)

    def load_errors(self) -> DataFrame:
        return self._recorded("load_errors", schemas.LOAD_ERRORS)

    def _next_id(self) -> int:
        """One above the largest key any completed run recorded; the data is not scanned."""
        top = self.loaded_files().agg(F.max("top")).first()[0]
        return 0 if top is None else int(top) + 1

    def run(self, lines: DataFrame, stop_before_record: bool = False) -> int:
        """Stage the files of ``lines`` not loaded yet; return how many files were new.

        ``stop_before_record`` ends the run after the data writes and before the
        files are recorded, as a stop at the worst moment would.
        """
        done = self.loaded_files().select("file").distinct()
        fresh = lines.join(done, "file", "left_anti")
        files = fresh.select("file").distinct()
        with scratch(self.spark, "incremental-parse") as path:
            return self._stage(fresh, files, path, stop_before_record)

    def _stage(self, fresh: DataFrame, files: DataFrame, path: str,
               stop_before_record: bool) -> int:
        parsed = parse_log_lines(fresh, self.paths, path=path)
        start, run = self._next_id(), f"run-{uuid.uuid4().hex}"
        seen = Observation("incremental_keys")
        recs = parsed.records().withColumn("id", F.col("id") + F.lit(start)).observe(seen, F.max("id").alias("top"))
        for name, df in (("event_staging", recs), ("load_errors", parsed.rejects())):
            df.write.parquet(f"{self._path(name)}/{RUN}={run}")
        if stop_before_record:
            return 0
        top = seen.get.get("top")
        top = start - 1 if top is None else int(top)
        done_now = files.select("file", F.lit(top).cast("bigint").alias("top"), F.lit(run).alias(RUN)).persist()
        n = done_now.count()
        done_now.write.mode("append").parquet(self._path("loaded_files"))
        done_now.unpersist()
        return n
