"""Generated surrogate keys.

``monotonically_increasing_id`` is unique within one job without any shuffle
or single-partition step; its values depend on the partitioning, so tables
read their keys back after writing them instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_id(start: int | Column = 0) -> Column:
    """Unique, increasing-within-partition bigint values starting at ``start`` or above."""
    start = start if isinstance(start, Column) else F.lit(int(start))
    return F.monotonically_increasing_id() + start


def with_surrogate_id(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """``df`` with a unique bigint key ``name`` as its first column."""
    rest = [c for c in df.columns if c != name]
    return df.select(surrogate_id(start).alias(name), *rest)
