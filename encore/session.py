"""Where jobs keep what they write: the shared folder the session names.

On a cluster ``spark.checkpoint.dir`` names storage every executor reaches;
warehouses made for one run and lineage cuts live below it.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, which every executor can reach."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path below the shared folder."""
    return f"{shared_dir(spark)}/encore/{label}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet.

    Asking first spares the session's listeners the error of a failed read.
    """
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)


@contextmanager
def scratch(spark: SparkSession, label: str):
    """A fresh folder below the shared folder, removed when the block ends.

    Only the folder this call made is removed, through the Hadoop file
    system of the path, so it works on any storage the cluster uses.
    """
    path = fresh_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = file_system(spark, path)
        if fs.exists(hadoop_path):
            fs.delete(hadoop_path, True)


def materialize_into(df, path: str):
    """Write ``df`` to ``path`` (a folder from :func:`scratch`) and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """No rows of ``schema``, made without starting Python in tasks as ``createDataFrame`` does."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
