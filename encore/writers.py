"""Several writers appending to one table at once, without locks.

Each append owns a range of surrogate keys.  A writer claims a range by putting
a file of its own into the folder with the range's number and then listing
that folder.  The range is theirs only if no other file is there; otherwise
they try a later number.  Claims stay, so no range ever gets a second owner.
This holds on any storage that lists a file once it is written.

Spark's own appends to a folder share one place for unfinished files, which the
first writer to finish clears.  So each writer finishes its files in a folder
of its own and then moves them into the table.
"""

from __future__ import annotations

import random
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import file_system

#: Bits of a key that number the rows of a task, and the tasks of an append.
ROW_BITS, TASK_BITS = 29, 17
RANGE = 1 << (ROW_BITS + TASK_BITS)
_SPARK_ROW_BITS = 33  # of monotonically_increasing_id


def claim_range(spark: SparkSession, folder: str, least: int = 0) -> int:
    """The number of a key range that nobody else owns, ``least`` or above.

    ``folder`` holds the claims of all writers to one table.
    """
    fs, root = file_system(spark, folder)
    fs.mkdirs(root)
    number = max([least - 1, *(int(s.getPath().getName()) for s in fs.listStatus(root))]) + 1
    while True:
        _, own = file_system(spark, f"{folder}/{number}")
        fs.create(file_system(spark, f"{folder}/{number}/{uuid.uuid4().hex}")[1]).close()
        if len(fs.listStatus(own)) == 1:
            return number
        number += random.randint(1, 8)  # writers that met here part


def with_keys_of_range(rows: DataFrame, key: str, number: int) -> DataFrame:
    """``rows`` with unique values of one key range as the first column ``key``.

    Fails if a task has over 2^29 rows or the write over 2^17 tasks, as keys
    would then leave the range.
    """
    rest = [c for c in rows.columns if c != key]
    numbered = rows.select(F.monotonically_increasing_id().alias(key), *rest)
    task, row = F.shiftright(key, _SPARK_ROW_BITS), F.col(key).bitwiseAND((1 << _SPARK_ROW_BITS) - 1)
    fits = (task < 1 << TASK_BITS) & (row < 1 << ROW_BITS)
    value = F.lit(number * RANGE) + F.shiftleft(task, ROW_BITS) + row
    return numbered.select(F.when(fits, value).otherwise(F.raise_error(F.lit(f"{key}: too many rows for one key range"))).alias(key), *rest)


def add_files(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as Parquet and add the files to ``folder``, beside those of other writers.

    A failed write adds nothing.  If the program ends while files are being
    moved, those moved so far stay, as with Spark's own appends.
    """
    spark, own = rows.sparkSession, f"{folder}/_adding-{uuid.uuid4().hex}"
    fs, made = file_system(spark, own)
    try:
        rows.write.parquet(own)
        for status in fs.listStatus(made):
            name = status.getPath().getName()
            if name.startswith("part-") and not fs.rename(status.getPath(), file_system(spark, f"{folder}/{name}")[1]):
                raise OSError(f"cannot move {name} into {folder}")
    finally:
        fs.delete(made, True)
